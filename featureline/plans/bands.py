"""Age and fare band edges derived from the labels, to check or replace the fixed ones.

A feature is reduced to one row per distinct value with the rows and survivors
below it.  What any edge would bring then follows from differences of those
sums, so every added edge costs one pass over distinct values, not over rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.functions.columns import usable_value
from featureline.operators.ordering import preceding
from featureline.operators.validate import valid_rows
from featureline.plans.features import with_split
from featureline.session import freeze
from featureline.sources import tables
from featureline.spec import MANIFEST as SPEC

TIE = 1e-9  # sums this close, relative to their size, count as equal


def _gain(survivors, rows):
    return survivors.cast("double") * survivors / rows


def supervised_bands(values: DataFrame, bands: dict[str, int], floor_percent: int = 1) -> DataFrame:
    """Cut each feature into bands that part survivors from others, one edge at a time.

    ``values`` has columns feature, value and label (0 or 1); rows without a
    value are left out.  ``bands`` gives the most bands per feature.  The next
    edge is the value with the greatest sum of survivors squared / rows over all
    bands (the smallest of equal ones), as long as every band keeps
    ``floor_percent`` of the feature's rows and the sum grows.  Returns feature,
    band, edge (NULL for band 0), rows and survivors; a feature without rows has
    no bands.
    """
    present = values.where(F.col("value").isNotNull() & ~F.isnan("value") & F.col("feature").isin(list(bands)))
    counts = present.groupBy("feature", "value").agg(F.count("*").alias("rows"), F.sum(F.col("label").cast("long")).alias("survivors"))
    order = [F.col("feature").asc(), F.col("value").asc()]
    below, _ = preceding(counts, order, weight="rows", out="rows_below")
    below, _ = preceding(below, order, weight="survivors", out="survivors_below")
    points = freeze(below.select("feature", "value", "rows_below", "survivors_below"))

    spark = values.sparkSession
    found: dict[str, list[tuple]] = {}  # per feature its bands: edge, first row, first survivor, rows, survivors
    whole = counts.groupBy("feature").agg(F.sum("rows").alias("rows"), F.sum("survivors").alias("survivors"))
    starts = {r["feature"]: r for r in points.groupBy("feature").agg(F.min("rows_below").alias("r"), F.min("survivors_below").alias("s")).collect()}
    for row in whole.collect():
        start = starts[row["feature"]]
        found[row["feature"]] = [(None, start["r"], start["s"], row["rows"], row["survivors"])]
    totals = {feature: cut[0][3] for feature, cut in found.items()}
    growing = {feature for feature in found if bands[feature] > 1}
    while growing:
        # at most one row per band, so this side of the join is always tiny
        sums = {f: sum(b[4] ** 2 / b[3] for b in found[f]) for f in growing}
        current = spark.createDataFrame(
            [(f, *b[1:], totals[f], sums[f] - b[4] ** 2 / b[3]) for f in growing for b in found[f]],
            "feature string, r0 long, s0 long, r long, s long, total long, others double",
        )
        left_r, left_s = F.col("rows_below") - F.col("r0"), F.col("survivors_below") - F.col("s0")
        inside = (left_r > 0) & (left_r < F.col("r"))
        large = (100 * left_r >= floor_percent * F.col("total")) & (100 * (F.col("r") - left_r) >= floor_percent * F.col("total"))
        tried = points.join(F.broadcast(current), "feature").where(inside & large).select(
            "feature", "value", "r0", left_r.alias("lr"), left_s.alias("ls"),
            (F.col("others") + _gain(left_s, left_r) + _gain(F.col("s") - left_s, F.col("r") - left_r)).alias("sum"))
        best = {r["feature"]: r["best"] for r in tried.groupBy("feature").agg(F.max("sum").alias("best")).collect()}
        growing = {f for f in growing if f in best and best[f] - sums[f] > TIE * best[f]}
        if not growing:
            break
        equal = F.lit(False)
        for f in growing:
            equal = equal | (F.col("feature") == f) & (F.col("sum") >= best[f] * (1 - TIE))
        chosen = tried.where(equal).groupBy("feature").agg(F.min(F.struct("value", "r0", "lr", "ls")).alias("cut"))
        for f, (edge, r0, lr, ls) in [(r["feature"], r["cut"]) for r in chosen.collect()]:
            at = next(i for i, b in enumerate(found[f]) if b[1] == r0)
            old = found[f][at]
            found[f][at : at + 1] = [(*old[:3], lr, ls), (edge, r0 + lr, old[2] + ls, old[3] - lr, old[4] - ls)]
        growing = {f for f in growing if len(found[f]) < bands[f]}
    rows = [(f, i, b[0], b[3], b[4]) for f in sorted(found) for i, b in enumerate(found[f])]
    return spark.createDataFrame(rows, "feature string, band int, edge double, rows long, survivors long")


def refit_feature_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Six age bands and five fare bands refitted on the survival model's training rows."""
    train = with_split(valid_rows(tables.passengers(spark, folder), SPEC), SPEC).where("split = 'train'")
    age = usable_value(SPEC.age, SPEC.sentinel)
    pair = F.explode(F.array(F.struct(F.lit(SPEC.age).alias("feature"), age.alias("value")), F.struct(F.lit(SPEC.fare).alias("feature"), F.col(SPEC.fare).alias("value"))))
    values = train.select(pair.alias("pair"), F.col(SPEC.label).alias("label")).select("pair.*", "label")
    return supervised_bands(values, {SPEC.age: len(SPEC.age_edges) + 1, SPEC.fare: len(SPEC.fare_edges) + 1})
