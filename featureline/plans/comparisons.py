"""Jobs that decide about models: release, retraining, further features, and the daily run.

Each job fits several models and measures them on the same rows.  Scores take
few distinct values, so every measure is read from counts per score and label.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureline.functions.columns import band, key_hash, missing_or_sentinel, usable_value
from featureline.operators.evaluate import probability_report
from featureline.operators.model import LogisticFit, feature_cells, newton_by_group
from featureline.operators.validate import valid_rows
from featureline.operators.vocabulary import fit_vocabulary
from featureline.plans import features as fp
from featureline.plans import jobs, stored_model
from featureline.session import freeze, run_folder
from featureline.sources import tables
from featureline.spec import MANIFEST as SPEC

REQUEST_COLUMNS = ["PassengerId", "Sex", "Age", "Fare"]


def release_gate(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Compare the model refitted with reported outcomes to the current one on the same held-out rows.

    The candidate is stored under ``output`` as the released model when its log-loss
    is lower; otherwise the model released there stays (the current one is stored if there is none).
    """
    refitted = fp.train(jobs.with_reported_outcomes(spark, folder), SPEC)
    models = {
        "current": stored_model.scoring_model(fp.train(tables.passengers(spark, folder), SPEC)),
        "candidate": stored_model.scoring_model(refitted),
    }
    held_out = refitted.prepared.rows.where(F.col("split") == "test").select(*REQUEST_COLUMNS, SPEC.label)
    for model in models.values():
        held_out = model.vocabulary.contains(held_out, SPEC.category, "_fl_seen").where("_fl_seen").drop("_fl_seen")
    reports = {
        name: probability_report(stored_model.score_columns(held_out, model), SPEC.label, "probability")
        for name, model in models.items()
    }
    old, new = reports["current"][1], reports["candidate"][1]
    winner = "candidate" if old is not None and old - new >= 1e-6 * old else "current"
    target = (output or run_folder(spark, "release")) + "/released"
    if winner == "candidate" or stored_model.released(spark, target) is None:
        stored_model.release(spark, models[winner], target)
    rows = [(name, *report, name == winner) for name, report in reports.items()]
    return spark.createDataFrame(rows, "model string, rows bigint, log_loss double, roc_auc double, released boolean")


def _calendar_month(moment: str) -> Column:
    """First day of the month (UTC) of a timestamp column."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(moment) / 86_400_000_000).cast("int"))
    return F.trunc(day, "month")


def _banded_counts(rows: DataFrame, by: list[str]) -> DataFrame:
    """Rows per combination of ``by``, category and bands, with what a mean age needs; missing ages have no band yet."""
    age = F.col(SPEC.age).cast("double")
    usable = usable_value(age, SPEC.sentinel)
    missing = missing_or_sentinel(age, SPEC.sentinel)
    columns = [SPEC.category, missing.alias("no_age"), F.when(~missing, band(age, SPEC.age_edges)).alias(SPEC.age_band), band(SPEC.fare, SPEC.fare_edges).alias(SPEC.fare_band)]
    return rows.groupBy(*by, *columns).agg(F.count("*").alias("rows"), F.sum(usable).alias("age_sum"), F.count(usable).alias("ages"))


def monthly_retraining_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Score each month's requests with the model known when the month began, against later outcomes.

    One model is fitted per calendar month (UTC) of requests, on the passengers loaded before it.
    The manifest and the requests are each read once and reduced to counts per month and
    combination of bands; every month's index, mean age, fit and measures come from those counts.
    """
    known = jobs.latest_outcome(spark, folder).where(F.col("outcome").isin(0, 1)).select("PassengerId", "outcome")
    requests = jobs.distinct_requests(spark, folder, [*REQUEST_COLUMNS, "requested_at"]).withColumn("month", _calendar_month("requested_at"))
    asked = freeze(_banded_counts(requests.join(known, "PassengerId", "left"), ["month", "outcome"]))
    months = [F.lit(r.month) for r in asked.select("month").distinct().collect() if r.month]

    passengers = fp.with_split(valid_rows(tables.passengers(spark, folder), SPEC), SPEC).withColumn("loaded", _calendar_month("loaded_at"))
    loads = _banded_counts(passengers, ["loaded", "split", SPEC.label])
    later = F.filter(F.array(*months).cast("array<date>"), lambda month: month > F.col("loaded"))
    known_then = loads.withColumn("month", F.explode(later)).groupBy("month", *[c for c in loads.columns if c not in ("loaded", "rows", "age_sum", "ages")])
    known_then = freeze(known_then.agg(*[F.sum(c).alias(c) for c in ("rows", "age_sum", "ages")]))

    seen = known_then.where(F.col(SPEC.category).isNotNull()).groupBy("month", SPEC.category).agg(F.sum("rows").alias("seen"))
    rank = F.row_number().over(Window.partitionBy("month").orderBy(F.desc("seen"), SPEC.category)) - 1
    index = seen.select("month", SPEC.category, rank.cast("double").alias(SPEC.category_indexed))
    train = known_then.where("split = 'train'")
    means = train.groupBy("month").agg(F.try_divide(F.sum("age_sum"), F.sum("ages")).alias("mean"))

    def with_features(counts: DataFrame) -> DataFrame:
        age_band = F.when(F.col("no_age"), band("mean", SPEC.age_edges)).otherwise(F.col(SPEC.age_band))
        return counts.join(index, ["month", SPEC.category], "left").join(means, "month", "left").withColumn(SPEC.age_band, age_band)

    cells = with_features(train)
    cells = cells.where(fp.complete_rows(cells, SPEC)).groupBy("month", *SPEC.features, SPEC.label).agg(F.sum("rows").alias("rows"))
    fits = cells.groupBy("month").applyInPandas(newton_by_group(SPEC.features, SPEC.label, "month"), "month date, term string, estimate double, rows bigint")
    terms = ["intercept", *SPEC.features]
    models = freeze(fits.groupBy("month").agg(F.max("rows").alias("train_rows"), *[F.max(F.when(F.col("term") == t, F.col("estimate"))).alias(f"b_{t}") for t in terms]))

    margin = sum((F.col(f"b_{t}") * F.col(t) for t in SPEC.features), F.col("b_intercept"))
    scored = with_features(asked).join(models, "month").withColumn("p", 1 / (1 + F.exp(-margin)))
    # a month whose train rows have one label only has no estimates
    scores = scored.where("outcome is not null and p is not null and not isnan(p)").groupBy("month", "p").agg(
        F.sum(F.when(F.col("outcome") == 1, F.col("rows")).otherwise(0)).alias("pos"), F.sum(F.when(F.col("outcome") == 0, F.col("rows")).otherwise(0)).alias("neg"))
    below = F.sum("neg").over(Window.partitionBy("month").orderBy("p")) - F.col("neg") / 2
    measures = scores.withColumn("below", below).groupBy("month").agg(
        F.sum(F.col("pos") + F.col("neg")).alias("evaluated"),
        (F.sum(-F.col("pos") * F.log("p") - F.col("neg") * F.log1p(-F.col("p"))) / F.sum(F.col("pos") + F.col("neg"))).alias("log_loss"),
        F.try_divide(F.sum(F.col("pos") * F.col("below")), (F.sum("pos") * F.sum("neg")).cast("double")).alias("roc_auc"),
    )
    totals = asked.where("month is not null").groupBy("month").agg(F.sum("rows").alias("requests"))
    return totals.join(models, "month", "left").join(measures, "month", "left").select(
        "month", F.coalesce("train_rows", F.lit(0)).alias("train_rows"), "requests", F.coalesce("evaluated", F.lit(0)).alias("evaluated"), "log_loss", "roc_auc")


def compare_feature_sets(spark: SparkSession, folder: str, folds: int = 5) -> DataFrame:
    """Cross-validated quality of the survival model with further manifest columns added.

    The rows are reduced to counts per combination of features, fold and label
    once; all fits and measures work on those counts.
    """
    passengers = tables.passengers(spark, folder)
    further = ["Pclass", "SibSp", "Parch", "Embarked_indexed"]
    ports = fit_vocabulary(valid_rows(passengers, SPEC), "Embarked", max_local=SPEC.max_local_vocabulary)
    train = ports.index(fp.split_features(fp.prepare(passengers, SPEC), "train", SPEC), "Embarked")
    train = train.dropna(subset=further).withColumn("fold", (key_hash(SPEC.key, SPEC.seed) % folds).cast("int"))
    cells = freeze(feature_cells(train, [*SPEC.features, *further, "fold"], SPEC.label))
    rows = []
    for name, added in {"none": [], **{c: [c] for c in further}, "all": further}.items():
        features = [*SPEC.features, *added]
        counts = cells.groupBy(*features, "fold", SPEC.label).agg(F.sum("rows").alias("rows"))
        others = counts.withColumn("held", F.explode(F.array(*map(F.lit, range(folds))))).where("held <> fold")
        others = others.groupBy("held", *features, SPEC.label).agg(F.sum("rows").alias("rows"))
        fit = newton_by_group(features, SPEC.label, "held")
        fitted = others.groupBy("held").applyInPandas(fit, "held int, term string, estimate double, rows bigint").collect()
        estimate = {(r["held"], r["term"]): r["estimate"] for r in fitted}
        probability = F.lit(None).cast("double")
        for held in {held for held, _ in estimate}:
            model = LogisticFit(tuple(features), estimate[held, "intercept"], tuple(estimate[held, c] for c in features), (), 0)
            probability = F.when(F.col("fold") == held, model.probability()).otherwise(probability)
        rows.append((name, *probability_report(counts.withColumn("p", probability), SPEC.label, "p", weight="rows")))
    return spark.createDataFrame(rows, "added string, rows bigint, log_loss double, roc_auc double")


def daily_run(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Take in landed files, refit on the current manifest, and score requests without a known outcome.

    The current manifest under ``output`` is updated; the model, the scores and what was
    rejected go to a new folder of ``output``/runs, so a repeated run gives the same rows.
    """
    target = output or run_folder(spark, "daily")
    trained = fp.train(jobs.merge_landed_lines(spark, folder, target), SPEC)
    run = f"{target}/runs/{uuid.uuid4().hex[:12]}"
    trained.prepared.rejected.write.parquet(f"{run}/rejected_rows")
    model = stored_model.scoring_model(trained)
    stored_model.save(spark, model, f"{run}/model")
    known = jobs.latest_outcome(spark, folder).where(F.col("outcome").isin(0, 1))
    waiting = jobs.distinct_requests(spark, folder, REQUEST_COLUMNS).join(known, "PassengerId", "left_anti")
    scores = stored_model.score_columns(waiting, model).select("request_id", "PassengerId", "probability", "prediction")
    scores.write.parquet(f"{run}/scores")
    written = spark.read.parquet(f"{run}/scores")
    written.where(F.col("probability").isNull()).write.parquet(f"{run}/unscorable")
    return written
