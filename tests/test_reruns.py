"""Reruns, stops and odd values: results must not depend on them."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from featureline.operators.impute import impute_by_group
from featureline.operators.model import newton_by_group
from featureline.plans import jobs, stored_model
from featureline.sources import delimited, landed, tables


def test_text_with_backslashes_survives_csv(spark, scratch):
    # made up for the test: texts that look like the mark for NULL
    texts = ["\\N", "\\\\N", "\\", "", None, "a\\b", "\\\n\"x\","]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    delimited.write_csv(df, f"{scratch}/out")
    assert [r.text for r in delimited.read_csv(spark, f"{scratch}/out", df.schema).orderBy("id").collect()] == texts


def test_merge_into_the_same_output_twice(spark, sf0001, scratch):
    first = {repr(r) for r in jobs.merge_landed_lines(spark, sf0001, scratch).collect()}
    bad = landed.quarantined(spark, f"{scratch}/intake").count()
    assert {repr(r) for r in jobs.merge_landed_lines(spark, sf0001, scratch).collect()} == first
    assert landed.quarantined(spark, f"{scratch}/intake").count() == bad > 0


def test_a_half_stored_model_is_fitted_again(spark, sf0001, scratch):
    passengers = tables.passengers(spark, sf0001)
    spark.range(3).write.parquet(f"{scratch}/model/attempt-0/vocabulary")  # all that a stop left
    stored = stored_model.fitted_once(spark, passengers, f"{scratch}/model")
    again = stored_model.fitted_once(spark, passengers.limit(0), f"{scratch}/model")
    assert again.fit.coefficients == stored.fit.coefficients


@pytest.mark.parametrize("groups", [3, 90])
def test_rows_without_a_group_get_their_own_mean(spark, groups):
    rows = [(None, 10.0), (None, 20.0), (None, None)] + [(f"g{i}", float(i)) for i in range(groups)]
    out, _, _ = impute_by_group(spark.createDataFrame(rows, "split string, age double"), "age", "filled")
    assert out.where("split is null and age is null").first()["filled"] == 15.0


def test_a_constant_feature_keeps_the_other_estimates():
    cells = pd.DataFrame({"m": 1, "a": [0, 0, 1, 1], "b": 2.0, "y": [0, 1, 0, 1], "weight": [30, 10, 10, 20]})
    out = newton_by_group(["a", "b"], "y", "m", weight="weight")(cells).set_index("term")["estimate"]
    assert out["b"] == 0 and out["intercept"] == pytest.approx(np.log(1 / 3)) and out["a"] == pytest.approx(np.log(6))


def test_valid_and_rejected_rows_are_the_input(spark, sf0001, scratch):
    rejected = jobs.validate_manifest(spark, sf0001, scratch).count()
    valid = spark.read.parquet(f"{scratch}/valid_rows")
    whole = tables.passengers(spark, sf0001)
    assert valid.columns == whole.columns and valid.count() + rejected == whole.count()
    assert valid.where(F.col("Sex").isNull()).isEmpty()
