"""The index, imputation and bands agree with the MLlib transformers they mirror."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer, Imputer, StringIndexer
from pyspark.sql import functions as F

from featureline.functions.columns import band
from featureline.operators.impute import fit_means
from featureline.operators.vocabulary import fit_vocabulary
from featureline.sources import tables
from featureline.spec import MANIFEST


def test_vocabulary_matches_string_indexer(spark, sf001):
    p = tables.passengers(spark, sf001).where(F.col("Ticket").isNotNull())
    for column in ("Sex", "Embarked", "Ticket"):
        model = StringIndexer(inputCol=column, outputCol="i", stringOrderType="frequencyDesc", handleInvalid="skip").fit(p)
        ours = [v for v, _ in fit_vocabulary(p, column).ordered]
        assert ours == list(model.labels), column


def test_means_match_imputer_with_a_missing_value(spark, sf001):
    p = tables.passengers(spark, sf001).select("Age").where(~F.isnan("Age") | F.col("Age").isNull())
    model = Imputer(inputCols=["Age"], outputCols=["a"], strategy="mean", missingValue=26.0).fit(p)
    expected = model.surrogateDF.first()["Age"]
    ours = fit_means(p.withColumn("split", F.lit("all")), "Age").first()["mean"]
    assert math.isclose(ours, expected, rel_tol=1e-12)


def test_bands_match_bucketizer(spark, sf001):
    p = tables.passengers(spark, sf001).select("Age", "Fare").where(
        F.col("Age").isNotNull() & ~F.isnan("Age") & F.col("Fare").isNotNull() & ~F.isnan("Fare")
    )
    for column, edges in (("Age", MANIFEST.age_edges), ("Fare", MANIFEST.fare_edges)):
        splits = [-math.inf, *edges, math.inf]
        ref = Bucketizer(splits=splits, inputCol=column, outputCol="ref").transform(p)
        diff = ref.where(band(column, edges) != F.col("ref")).count()
        assert diff == 0, column
