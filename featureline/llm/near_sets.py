"""Groups of documents whose sets of word shingles are nearly equal, found exactly.

Equal sets count once.  The shingles of a set are put in one order for the whole
corpus: a fixed share of all shingles first, rarest first.  Two sets that reach
the similarity must share a shingle among the first few of each (their
prefixes), and only shingles that occur in several sets enter the index.

Index lists are not multiplied out.  In each list one set is compared with all
others; sets found similar to it inherit its group, so pairs within a group are
never compared.  What remains is compared in full, skipping blocks of sets whose
size or position in the list rules the similarity out, and pairs that their
summaries or the distances already computed to a common set rule out.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featureline.llm.components import connected
from featureline.llm.corpus import chunked, stored, stored_in_buckets
from featureline.llm.words import U, Words, blocks, encoded, mixed, signed, windows

RANKED_SHARE = 0.3  # share of the shingles whose frequency is counted
STAR_ROUNDS = 3
SUMMARY = [f"bits{i}" for i in range(8)]  # parity of the shingles that fall into each of 512 cells


def shingle_sets(texts: list[bytes], length: int) -> list[np.ndarray]:
    """Sorted distinct keys of each text's ``length``-word shingles, A-Z lower-cased.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    sets = []
    for a, b in blocks(texts):
        words = Words(texts[a:b], lower=True)
        keys = windows(words.keys[0], length)
        for start, end in zip(words.bounds[:-1], words.bounds[1:]):
            if end - start >= length:
                sets.append(np.unique(keys[start : end - length + 1]))
            else:
                sets.append(windows(words.keys[0][start:end], end - start) if end > start else keys[:0])
    return sets


def _signatures(length: int):
    """Size and 128-bit key of every document's set."""

    def sign(batches):
        for rows in batches:
            sets = shingle_sets(encoded(rows["text"]), length)
            high = [int(np.sum(mixed(s), dtype=U)) for s in sets]
            low = [int(np.sum(mixed(s ^ U(0xA5A5A5A5A5A5A5A5)), dtype=U)) for s in sets]
            yield pd.DataFrame({
                "chunk": rows["chunk"], "doc_id": rows["doc_id"], "size": [len(s) for s in sets],
                "high": signed(np.array(high, dtype=U)), "low": signed(np.array(low, dtype=U)),
            })

    return sign


def _ranked(keys: np.ndarray) -> np.ndarray:
    return mixed(keys) < U(int(RANKED_SHARE * 2**64))


def _frequencies(length: int):
    """How many of the chunk's distinct sets hold each counted shingle."""

    def count(rows: pd.DataFrame, distinct: pd.DataFrame) -> pd.DataFrame:
        chosen = rows[rows["doc_id"].isin(distinct["doc_id"])].drop_duplicates("doc_id")
        keys = [s[_ranked(s)] for s in shingle_sets(encoded(chosen["text"]), length)]
        found, counts = np.unique(np.concatenate([np.empty(0, U), *keys]), return_counts=True)
        chunk = int(rows["chunk"].iloc[0]) if len(rows) else 0
        return pd.DataFrame({"chunk": np.full(len(found), chunk), "token": signed(found), "n": counts})

    return count


def _prefixes(length: int, percent: int):
    """Index entries of the chunk's distinct sets: their first shingles in the common order."""

    def index(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        is_doc = answers["n"].to_numpy() == 0
        chosen = rows[rows["doc_id"].isin(answers["token"][is_doc])].drop_duplicates("doc_id")
        repeated, counts = pd.Index(answers["token"][~is_doc]), np.append(answers["n"].to_numpy()[~is_doc], 1)
        out = []
        for doc_id, keys in zip(chosen["doc_id"], shingle_sets(encoded(chosen["text"]), length)):
            n = len(keys)
            first = n + percent * n // -100 + 1  # a similar set shares at least percent of this one
            ranked = _ranked(keys)
            counted = counts[repeated.get_indexer(signed(keys[ranked]))]
            count = np.zeros(n, np.int64)
            count[ranked] = counted
            order = np.lexsort((keys, count, ~ranked))[:first]
            entries = order[count[order] != 1]
            place = np.flatnonzero(count[order] != 1)
            odd = np.bincount((keys & U(511)).astype(np.int64), minlength=512).astype(np.uint8) & 1
            bits = dict(zip(SUMMARY, np.packbits(odd).view(np.int64)))
            out.append(pd.DataFrame({"token": signed(keys[entries]), "doc_id": doc_id, "size": n, "place": place, **bits}))
        return pd.concat(out) if out else pd.DataFrame(columns=["token", "doc_id", "size", "place", *SUMMARY])

    return index


def _chosen(rows: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
    """The texts of the chunk's documents that are in the index."""
    return rows.loc[rows["doc_id"].isin(members["doc_id"]), ["doc_id", "text"]].drop_duplicates("doc_id")


def _compared(length: int):
    """Shared and joint shingles of each pair of texts."""

    def compare(batches):
        for rows in batches:
            known: dict[int, np.ndarray] = {}
            for side in "ab":
                new = rows[~rows[side].isin(known)].drop_duplicates(side)
                known |= dict(zip(new[side], shingle_sets(encoded(new[f"text_{side}"]), length)))
            shared = [len(np.intersect1d(known[a], known[b], assume_unique=True)) for a, b in zip(rows["a"], rows["b"])]
            joint = [len(known[a]) + len(known[b]) - s for a, b, s in zip(rows["a"], rows["b"], shared)]
            yield pd.DataFrame({"a": rows["a"], "b": rows["b"], "shared": shared, "joint": joint})

    return compare


def _needed(size, other, percent: int):
    """Fewest shared shingles with which sets of these sizes reach the similarity."""
    return F.ceil(percent * (size + other) / (100 + percent) - 1e-6)


def _alike(left, right, percent: int):
    """Whether the sizes and summaries of two sets leave the similarity possible."""
    different = reduce(add, (F.bit_count(left(b).bitwiseXOR(right(b))) for b in SUMMARY))
    needed = _needed(left("size"), right("size"), percent)
    return (F.least(left("size"), right("size")) >= needed) & (different <= left("size") + right("size") - 2 * needed)


def _middle(entries: DataFrame, turn: int) -> DataFrame:
    """One set of each index list to compare the others with.

    First the set with the largest share of shingles that others have too, as the
    original of a group of edited copies has; later another one for each list.
    """
    order = F.struct(-F.col("common"), "doc_id") if turn == 0 else F.xxhash64(F.lit(turn), "token", "doc_id")
    return entries.groupBy("token").agg(F.min_by(F.struct("doc_id", "grp", "size", *SUMMARY), order).alias("middle"))


def _stars(entries: DataFrame, turn: int, percent: int) -> DataFrame:
    """In each index list, one set against the sets of other groups."""
    stars = entries.join(_middle(entries, turn), "token").where(
        (F.col("grp") != F.col("middle.grp")) & _alike(F.col, lambda c: F.col(f"middle.{c}"), percent)
    )
    return stars.select(F.least("doc_id", "middle.doc_id").alias("a"), F.greatest("doc_id", "middle.doc_id").alias("b"))


def _remaining(entries: DataFrame, tested: DataFrame, percent: int) -> DataFrame:
    """In each index list, all pairs of different groups that sizes, positions and known distances leave possible."""
    middle = _middle(entries, 0).select("token", F.col("middle.doc_id").alias("middle"))
    near = tested.select("a", "b", (1 - F.col("shared") / F.col("joint")).alias("distance"))
    near = near.unionAll(near.select(F.col("b").alias("a"), F.col("a").alias("b"), "distance"))
    entries = entries.join(middle, "token").join(
        near.select(F.col("a").alias("middle"), F.col("b").alias("doc_id"), "distance"), ["middle", "doc_id"], "left"
    )
    step = F.floor(F.ln("size") / float(np.log(100 / percent)))
    right = entries.select("token", step.alias("step"), *(F.col(c).alias(f"{c}_b") for c in ("doc_id", "size", "place", "grp", "distance", *SUMMARY)))
    left = entries.withColumn("step", F.explode(F.array(step, step + 1)))
    needed = _needed(F.col("size"), F.col("size_b"), percent)
    possible = (
        (F.col("grp") != F.col("grp_b"))
        & ((F.col("size") < F.col("size_b")) | (F.col("size") == F.col("size_b")) & (F.col("doc_id") < F.col("doc_id_b")))
        & (F.least(F.col("size") - F.col("place"), F.col("size_b") - F.col("place_b")) >= needed)
        & _alike(F.col, lambda c: F.col(f"{c}_b"), percent)
        & F.coalesce(F.abs(F.col("distance") - F.col("distance_b")) <= 1 - percent / 100 + 1e-9, F.lit(True))
    )
    pairs = left.join(right, ["token", "step"]).where(possible)
    return pairs.select(F.least("doc_id", "doc_id_b").alias("a"), F.greatest("doc_id", "doc_id_b").alias("b"))


def near_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 5, percent: int = 80, chunk_bytes: int = 16 << 20) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` hundredths.

    Returns per row: doc_id, n_shingles and component_id, the least id reachable
    over links (its own without any).  Missing and wordless texts have no
    shingles and no links.  Rows that share an id are one document with the sets
    of all its rows linked.
    """
    rows = stored_in_buckets(chunked(docs, id_column, text_column, chunk_bytes).repartition("chunk"), "chunk")  # read chunk by chunk three times
    signed_sets = rows.mapInPandas(_signatures(length), "chunk int, doc_id long, size int, high long, low long")
    same = Window.partitionBy("size", "high", "low")
    sets = stored(signed_sets.withColumn("first", F.when(F.col("size") == 0, F.col("doc_id")).otherwise(F.min("doc_id").over(same))))
    distinct = sets.where("size > 0 and doc_id = first").select("chunk", "doc_id").distinct()

    by_chunk = rows.groupBy("chunk")
    counts = by_chunk.cogroup(distinct.groupBy("chunk")).applyInPandas(_frequencies(length), "chunk int, token long, n int")
    repeated = counts.withColumn("n", F.sum("n").over(Window.partitionBy("token")).cast("int")).where("n > 1")
    answers = repeated.select("chunk", "token", "n").unionAll(distinct.select("chunk", "doc_id", F.lit(0)))
    entries = stored(by_chunk.cogroup(answers.groupBy("chunk")).applyInPandas(
        _prefixes(length, percent), ", ".join(["token long, doc_id long, size int, place int", *(f"{b} long" for b in SUMMARY)])
    ))

    entries = stored(entries.join(entries.groupBy("token").count().where("count > 1").select("token"), "token"))
    members = entries.groupBy("doc_id", "size").agg((F.count("*") / F.col("size")).alias("common"))
    entries = stored(entries.join(members.select("doc_id", "common"), "doc_id"))
    indexed = distinct.join(members, "doc_id", "left_semi")
    texts = stored(by_chunk.cogroup(indexed.groupBy("chunk")).applyInPandas(_chosen, "doc_id long, text string"))
    tested, groups = None, None
    for turn in range(STAR_ROUNDS + 1):
        grouped = entries.withColumn("grp", F.col("doc_id")) if groups is None else entries.join(
            groups.select(F.col("node").alias("doc_id"), F.col("component").alias("found")), "doc_id", "left"
        ).withColumn("grp", F.coalesce("found", "doc_id")).drop("found")
        mixed_lists = grouped.groupBy("token").agg(F.min("grp").alias("low"), F.max("grp").alias("high")).where("low <> high")
        open_lists = grouped.join(mixed_lists.select("token"), "token")
        pairs = _stars(open_lists, turn, percent) if turn < STAR_ROUNDS else _remaining(open_lists, tested, percent)
        pairs = pairs.distinct()
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        with_texts = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a").join(
            texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"
        )
        results = with_texts.select("a", "b", "text_a", "text_b").mapInPandas(_compared(length), "a long, b long, shared int, joint int")
        tested = stored((results if tested is None else tested.unionAll(results)))
        groups = connected(tested.where(F.col("shared") * 100 >= F.col("joint") * percent).select("a", "b"))
    copies = sets.where("first <> doc_id").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    twice = sets.groupBy("doc_id").agg(F.min("first").alias("a"), F.max("first").alias("b")).where("a <> b").select("a", "b")
    found = connected(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionAll(copies).unionAll(twice))
    return sets.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )
