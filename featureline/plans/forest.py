"""A random forest on the manifest's raw columns, measured against the survival model.

Numbers go into the trees as they are.  Text columns can hold any number of
values, so each value falls into one of ``BUCKETS`` hash buckets and is replaced
by that bucket's survival rate.  A training row's rate comes from the other folds
of passengers only; otherwise a rare value would give its own label away.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.functions.columns import key_hash
from featureline.operators.evaluate import probability_report
from featureline.plans import features as fp
from featureline.session import freeze
from featureline.sources import tables
from featureline.spec import MANIFEST as SPEC

NUMBERS = ("Pclass", "Age", "SibSp", "Parch", "Fare")
TEXTS = ("Sex", "Ticket", "Cabin", "Embarked")
BUCKETS = 4_096
FOLDS = 5
PRIOR_ROWS = 20  # weight of the overall survival rate in each bucket's rate


def _bucket(column: str):
    return F.pmod(F.xxhash64(F.coalesce(F.trim(F.lower(column)), F.lit("")), F.col(column).isNull()), F.lit(BUCKETS)).cast("int")


def with_survival_rates(rows: DataFrame, texts: tuple[str, ...] = TEXTS) -> DataFrame:
    """Add ``<text>_rate`` per text column from the labels of the train rows (column ``split``).

    Held-out rows get the rate over all train rows, train rows that of the other
    folds.  Buckets without any such row get the overall rate.
    """
    fold = F.when(F.col("split") == "train", (key_hash(SPEC.key, SPEC.seed + 1) % FOLDS).cast("int")).otherwise(FOLDS)
    out = rows.withColumn("_fl_fold", fold)
    overall = out.where("split = 'train'").agg(F.avg(SPEC.label)).first()[0] or 0.0
    for text in texts:
        out = out.withColumn("_fl_bucket", _bucket(text))
        counts = out.where("split = 'train'").groupBy("_fl_bucket", "_fl_fold").agg(F.count("*").alias("n"), F.sum(SPEC.label).alias("s"))
        held = counts.withColumn("held", F.explode(F.array(*map(F.lit, range(FOLDS + 1))))).where("held <> _fl_fold")
        rates = held.groupBy("_fl_bucket", F.col("held").alias("_fl_fold")).agg(
            ((F.sum("s") + PRIOR_ROWS * overall) / (F.sum("n") + PRIOR_ROWS)).alias(f"{text}_rate"))
        # at most BUCKETS * (FOLDS + 1) rows, whatever the table's size
        out = out.join(F.broadcast(rates), ["_fl_bucket", "_fl_fold"], "left").fillna(overall, [f"{text}_rate"]).drop("_fl_bucket")
    return out.drop("_fl_fold")


def forest_comparison(spark: SparkSession, folder: str, trees: int = 30, depth: int = 8) -> DataFrame:
    """Log-loss and ROC AUC of the random forest and of the survival model on the same held-out rows."""
    passengers = tables.passengers(spark, folder)
    trained = fp.train(passengers, SPEC)
    rates = [f"{text}_rate" for text in TEXTS]
    rows = freeze(with_survival_rates(trained.prepared.rows).select(SPEC.key, "split", SPEC.label, SPEC.category_indexed, *NUMBERS, *rates))
    known = rows
    for column in NUMBERS:  # trees can part missing values from all others below every real one
        known = known.withColumn(column, F.coalesce(F.nanvl(F.col(column).cast("double"), F.lit(-1e9)), F.lit(-1e9)))
    vectors = VectorAssembler(inputCols=[*NUMBERS, *rates], outputCol="_fl_inputs").transform(known)
    held_out = rows.where("split = 'test'")
    reports = {"logistic_regression": probability_report(
        fp.score(fp.split_features(fp.Prepared(rows, rows, trained.prepared.vocabulary, trained.means, trained.prepared.fitted_means), "test"), trained.fit),
        SPEC.label, "probability")}
    report = (held_out.count(), None, None)
    if vectors.where("split = 'train'").select(SPEC.label).distinct().count() == 2:
        forest = RandomForestClassifier(featuresCol="_fl_inputs", labelCol=SPEC.label, numTrees=trees, maxDepth=depth, maxBins=64, seed=SPEC.seed)
        scored = forest.fit(vectors.where("split = 'train'")).transform(vectors.where("split = 'test'"))
        chance = vector_to_array("probability")[1]
        report = probability_report(scored.select(SPEC.label, F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), chance)).alias("p")), SPEC.label, "p")
    reports["random_forest"] = report
    return spark.createDataFrame([(name, *r) for name, r in reports.items()], "model string, rows long, log_loss double, roc_auc double")
