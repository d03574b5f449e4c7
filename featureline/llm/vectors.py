"""Near-duplicate vectors found with a forest of random-projection trees.

Each tree splits the vectors of a label at the median of a random projection,
again and again until a leaf is small; vectors near a median go to both sides.
The medians come from a bounded sample, then every vector walks down all trees
in one pass, and only the numbers of its leaves are kept.  A leaf that is still
large is split again in the same way.

Vectors are compared within leaves only, one tree after the other.  A pair that
meets in several leaves counts in the first of them, so that leaves return counts
and a few links rather than pairs.  Equal vectors take part once, with their number.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureline.llm.components import connected
from featureline.llm.corpus import stored

LEVELS = 40
SAMPLE = 20_000  # vectors of a label, or of a leaf to be split again, that place the medians
PART = 50_000  # vectors that one task sends down the trees
BLOCK = 2_000  # vectors of a leaf that one task holds


def _units(vectors: pd.Series) -> np.ndarray:
    rows = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class _Splits:
    """Random directions of the splits below a node, and which vectors go to which side."""

    def __init__(self, units: np.ndarray, node: int, threshold: float, seed: int):
        self.units, self.node, self.seed = units, int(node), seed
        self.margin = math.sqrt((2 - 2 * threshold) / units.shape[1])  # how far apart linked vectors usually lie along a direction

    def places(self, tree: int, split: int, own: np.ndarray) -> np.ndarray:
        direction = np.random.default_rng([self.seed, self.node, tree, split]).standard_normal(self.units.shape[1])
        return self.units[own] @ (direction / np.linalg.norm(direction))

    def sides(self, split: int, own: np.ndarray, places: np.ndarray, middle: float) -> list[tuple[int, np.ndarray]]:
        return [(2 * split, own[places <= middle + self.margin]), (2 * split + 1, own[places >= middle - self.margin])]


def _medians(trees: int, leaf: int, threshold: float, seed: int):
    """The splits of every tree below a node, placed by a sample of its vectors."""

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        splits, found = _Splits(_units(rows["embedding"]), rows["node"].iloc[0], threshold, seed), []
        small = max(50, leaf * len(rows) / rows["n"].iloc[0])
        for tree in range(trees):
            waiting = [(1, np.arange(len(rows)))]
            while waiting:
                split, own = waiting.pop()
                if len(own) <= small or split >> LEVELS:
                    continue
                places = splits.places(tree, split, own)
                middle = float(np.median(places))
                sides = splits.sides(split, own, places, middle)
                if max(len(side) for _, side in sides) < 0.9 * len(own):  # others are too close to part
                    found.append((splits.node, tree, split, middle))
                    waiting += sides
        return pd.DataFrame(found, columns=["node", "tree", "split", "middle"])

    return fit


def _walk(trees: int, threshold: float, seed: int):
    """The leaves that each vector of a part reaches below its node."""

    def walk(rows: pd.DataFrame, medians: pd.DataFrame) -> pd.DataFrame:
        if rows.empty:
            return pd.DataFrame({"key": [], "tree": [], "node": [], "split": [], "above": []})
        splits, found = _Splits(_units(rows["embedding"]), rows["node"].iloc[0], threshold, seed), []
        middles = dict(zip(zip(medians["tree"], medians["split"]), medians["middle"]))
        keys, first = rows["key"].to_numpy(), rows["tree"].iloc[0]
        for tree in range(trees):
            waiting = [(1, np.arange(len(rows)))]
            while waiting:
                split, own = waiting.pop()
                middle = middles.get((tree, split))
                if middle is None:
                    found.append(pd.DataFrame({"key": keys[own], "tree": first + tree, "split": split}))
                elif len(own):
                    waiting += splits.sides(split, own, splits.places(tree, split, own), middle)
        return pd.concat(found).assign(node=splits.node, above=rows["n"].iloc[0])

    return walk


def _leaves(points: DataFrame, trees: int, leaf: int, threshold: float, seed: int) -> DataFrame:
    """The leaves that each vector reaches: ``key``, ``tree``, ``node`` and the leaf's size ``n``."""
    code = lambda *columns: F.xxhash64(*columns).bitwiseAND((1 << 62) - 1).alias("node")
    nodes = members = points.select("key", "embedding", F.lit(0).alias("tree"), code("block"), F.lit(1 << 62).alias("above"))
    done = None
    while True:
        # a node that hardly shrank holds vectors too close to part
        full = (F.col("n") > 2 * leaf) & (F.col("n") < 0.9 * F.col("above"))
        sizes = stored(nodes.groupBy("node", "above").agg(F.count("*").alias("n")).select("node", "n", full.alias("full")))
        sized = nodes.select("key", "tree", "node").join(sizes, "node")
        ended = sized.where("not full").select("key", "tree", "node", "n")
        done = ended if done is None else done.unionAll(ended)
        large = sizes.where("full").select("node", "n", F.ceil(F.col("n") / PART).cast("int").alias("parts"))
        if large.isEmpty():
            return stored(done)
        members = members.join(large, "node").withColumn("part", F.pmod(F.xxhash64("key"), "parts").cast("int"))
        drawn = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 30)) * F.col("n") < SAMPLE * float(1 << 30)
        medians = stored(members.where(drawn).select("node", "n", "embedding").groupBy("node").applyInPandas(
            _medians(trees, leaf, threshold, seed), "node long, tree int, split long, middle double"))
        if medians.isEmpty():
            return stored(done.unionAll(sized.where("full").select("key", "tree", "node", "n")))
        spread = medians.join(large.select("node", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")), "node")
        reached = members.select("key", "embedding", "tree", "node", "n", "part").groupBy("node", "part").cogroup(spread.groupBy("node", "part")).applyInPandas(
            _walk(trees, threshold, seed), "key long, tree int, node long, split long, above long")
        nodes, trees = stored(reached.select("key", "tree", code("node", "tree", "split"), "above")), 1
        members = nodes.join(points.select("key", "embedding"), "key")


def _filled(lists: list[np.ndarray]) -> np.ndarray:
    """The lists as rows of equal length, filled up with numbers that no other row has."""
    lengths = np.array([len(x) for x in lists])
    rows = np.repeat(-1 - np.arange(len(lists))[:, None], lengths.max(), axis=1)
    rows[np.arange(lengths.max()) < lengths[:, None]] = np.concatenate(lists)
    return rows


def _linked(threshold: float):
    """Links of the vectors of one part of a leaf: their number, and one to the first vector of each group."""

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["key", "half"]).sort_values("key", ignore_index=True)
        ids, copies = rows["key"].to_numpy(), rows["copies"].to_numpy()
        units, half = _units(rows["embedding"]), rows["half"].to_numpy()
        earlier = _filled(list(rows["earlier"]))
        two = half.max() > half.min()
        counts, least = np.zeros(len(ids), np.int64), np.arange(len(ids))
        pairs = []
        for start in range(0, len(ids), 500):
            a, b = np.nonzero(units[start : start + 500] @ units[start:].T >= threshold)
            keep = (a < b) & ((half[start + a] != half[start + b]) if two else True)
            a, b = start + a[keep], start + b[keep]
            for cut in range(0, len(a), 50_000):
                i, j = a[cut : cut + 50_000], b[cut : cut + 50_000]
                for leaf in earlier.T:  # most pairs that share an earlier leaf drop out at once
                    apart = (leaf[i][:, None] != earlier[j]).all(axis=1)
                    i, j = i[apart], j[apart]
                np.add.at(counts, i, copies[j])
                np.add.at(counts, j, copies[i])
            pairs.append((a, b))
        a, b = (np.concatenate(x) for x in zip(*pairs))
        while len(a):  # the least vector of each group spreads along its links
            low = np.minimum(least[a], least[b])
            before = least.copy()
            np.minimum.at(least, a, low)
            np.minimum.at(least, b, low)
            if (before == least).all():
                break
        return pd.DataFrame({"key": ids, "links": counts, "least": ids[least]})

    return link


def near_vectors(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
                 threshold: float = 0.98, trees: int = 5, leaf: int = 1_000, seed: int = 11) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``threshold``.

    Every link returned is checked in double precision; a few close pairs may
    never share a leaf (``trees`` trades time for fewer of them).  Returns per
    row: vec_id, n_links, component_id (the least id reachable) and kept.
    Vectors that are missing, zero or hold missing or non-finite numbers, and
    rows without an id or a label, link with nothing; so do vectors of different
    lengths.  A row that repeats with its id counts once.  An id with several
    vectors takes part with each; its rows show the most links of one of them
    and the least group.
    """
    named = table.select(table[id_column].alias("vec_id"), table[vector_column].alias("embedding"), table[label_column].alias("label"))
    good = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    valid = named.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & good).select("vec_id", "embedding", F.struct("label", F.size("embedding").alias("size")).alias("block"))
    # equal vectors of a label are known by 128 bits, so that ids travel without their vectors
    valid = valid.select("*", F.xxhash64("block", "embedding").alias("high"), F.xxhash64(F.lit(1), "block", "embedding").alias("low"))
    ids = valid.select("vec_id", "high", "low")
    copies = ids.distinct().groupBy("high", "low").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    different = valid.groupBy("high", "low").agg(F.any_value("block").alias("block"), F.any_value("embedding").alias("embedding"))
    points = stored(different.join(copies, ["high", "low"]).withColumn("key", F.monotonically_increasing_id()))
    reached = _leaves(points, trees, leaf, threshold, seed).groupBy("key").agg(F.collect_list(F.struct("tree", "node", "n")).alias("leaves"))
    leaves = stored(points.select("key", "embedding", "copies").join(reached, "key"))

    # a leaf that could not be split is compared in pairs of blocks
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("key"), blocks).cast("int")
    links = None
    for tree in range(trees):  # the shuffle holds the vectors of one tree at a time
        inside = leaves.select("*", F.inline(F.filter("leaves", lambda x: x["tree"] == tree)))
        earlier = F.transform(F.filter("leaves", lambda x: x["node"] < F.col("node")), lambda x: x["node"])
        parts = inside.select("key", "embedding", "copies", "node", earlier.alias("earlier"), own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        compared = parts.select("key", "embedding", "copies", "node", "earlier", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), F.when(F.col("own") <= F.col("other"), 0).otherwise(1).alias("half"))
        found = stored(compared.groupBy("node", "low", "high").applyInPandas(_linked(threshold), "key long, links long, least long").where("links > 0 or key <> least"))
        links = found if links is None else links.unionAll(found)

    counts = links.groupBy("key").agg(F.sum("links").alias("links"))
    groups = stored(connected(links.select(F.col("key").alias("a"), F.col("least").alias("b"))).withColumnRenamed("node", "key"))
    least = points.join(groups, "key").groupBy("component").agg(F.min("vec_id").alias("component_id"))
    found = points.join(counts, "key", "left").join(groups.join(least, "component"), "key", "left").select(
        "high", "low", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")).where("n_links > 0")
    linked = ids.join(found, ["high", "low"]).groupBy("vec_id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return named.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
