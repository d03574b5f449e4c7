"""Log-probability of texts under a prediction-by-partial-matching byte model.

A text is read as its words (A-Z lower-cased) joined by one space, then one end
mark.  A trie of byte contexts, counted over all training texts, predicts each
byte from the ``order`` bytes before it.  A byte never seen in that context
escapes to the next shorter one, where bytes already ruled out by the longer
context take no share (symbol exclusion), down to even odds at the end.  Half a
count of each seen byte is kept back for escapes.

The trie grows with the corpus and stays a distributed table.  Its short levels
are aggregations of the longest contexts, and probabilities pass from level to
level by joins.  The long levels, which are by far the larger part, need no
joins: the table is dealt out once by the last bytes of the context, so that
a part holds all longer contexts with those bytes and works through them level by
level.  Each chunk of documents receives the entries that it asked for.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featureline.llm.corpus import chunked, stored, stored_in_buckets
from featureline.llm.words import Words, blocks, encoded, signed

END = b"\n"  # never part of a word
CHUNK_BYTES = 32 << 20
MAX_ORDER = 6
SHORT = 3  # bytes of the contexts whose levels are joined; longer ones are worked through in parts
PART_ROWS = 2_000_000  # trie entries of a part, about


def _normal(texts) -> list[bytes]:
    return [b" ".join(t.lower().split()) + END for t in encoded(texts)]


def _contexts(texts: list[bytes], order: int) -> np.ndarray:
    """For every byte, the byte as the top and the ``order`` bytes before it below, the oldest lowest."""
    data = END * 8 + b"".join(texts)
    grams = np.ndarray(len(data) - 8, dtype="<u8", buffer=data, offset=1, strides=(1,)) >> np.uint64(8 * (7 - order))
    at = np.cumsum([0] + [len(t) for t in texts[:-1]])
    for i in range(min(order, 8)):  # contexts begin anew at the start of a text
        here = at + i
        inside = here < np.append(at[1:], len(grams))
        here = here[inside]
        known = np.uint64(8 * (order - i))
        low = (np.uint64(1) << known) - np.uint64(1)
        pad = np.uint64(int.from_bytes(END * 8, "little")) & low
        grams[here] = (grams[here] & ~low) | pad
    return signed(grams)


def _counted(keys: list[np.ndarray], weights: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    codes, distinct = pd.factorize(np.concatenate(keys))
    return distinct, np.bincount(codes, weights=np.concatenate(weights), minlength=len(distinct)).astype(np.int64)


def _asked(order: int, words: bool):
    """Distinct keys of a chunk with their counts in its training texts."""

    def ask(rows: pd.DataFrame) -> pd.DataFrame:
        texts, train = _normal(rows["text"]), rows["train"].to_numpy(bool)
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for a, b in blocks(texts):
            if words:
                block = Words(texts[a:b], lower=False)
                keys, lengths = signed(block.keys[0]), np.diff(block.bounds)
            else:
                keys, lengths = _contexts(texts[a:b], order), np.array([len(t) for t in texts[a:b]])
            held.append(_counted([keys], [np.repeat(train[a:b], lengths)]))
            if len(held) > 7:
                held = [_counted(*map(list, zip(*held)))]
        keys, counts = _counted(*map(list, zip(*held)))
        return pd.DataFrame({"chunk": rows["chunk"].iloc[0], "key": keys, "n": counts})

    return ask


def _level(grams: DataFrame, order: int, k: int) -> DataFrame:
    """Counts of (context, byte) for contexts of ``k`` bytes."""
    return grams.groupBy(F.shiftrightunsigned("key", 8 * (order - k)).alias("key")).agg(F.sum("n").alias("n"))


def _short_levels(grams: DataFrame, order: int, longest: int) -> DataFrame:
    """Counts, and the share left to each byte by its shorter contexts, for contexts of ``longest`` bytes."""
    known = None
    for k in range(longest + 1):
        context = F.col("key").bitwiseAND((1 << (8 * k)) - 1)
        by = Window.partitionBy("context")
        level = _level(grams, order, k).withColumn("context", context)
        level = level.withColumn("total", F.sum("n").over(by)).withColumn("kinds", F.count_if(F.col("n") > 0).over(by))
        if known is None:
            below = F.when(F.col("kinds") < 256, F.lit(1.0) / (256 - F.col("kinds"))).otherwise(F.lit(1.0))
            level = level.withColumn("below", below)
        else:
            shorter = known.select(F.col("key").alias("up"), *(F.col(c).alias(f"up_{c}") for c in ("n", "total", "kinds", "below")))
            level = level.join(shorter, F.shiftrightunsigned(level["key"], 8) == shorter["up"])
            left = F.col("up_total") - F.sum(F.when(F.col("n") > 0, F.col("up_n")).otherwise(0)).over(by)
            others = F.col("up_kinds") - F.col("kinds")
            level = level.withColumn("left", left).withColumn("others", others).withColumn(
                "below",
                F.when(F.col("left") <= 0, F.col("up_below"))
                .when(F.col("up_n") > 0, (F.col("up_n") - 0.5) / F.col("left"))
                .otherwise(0.5 * F.col("others") / F.col("left") * F.col("up_below")),
            )
        known = level.select("key", "n", "total", "kinds", "below")
    return known


def _chances(n: np.ndarray, total: np.ndarray, kinds: np.ndarray, below: np.ndarray) -> np.ndarray:
    """Probability of each byte in its context, where ``total`` is what the bytes allowed there have been seen."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(total <= 0, below, np.where(n > 0, (n - 0.5) / total, 0.5 * kinds / total * below))


def _long_levels(order: int, longest: int):
    """log10 probability of every entry of a part, from the level of ``longest`` bytes on."""

    def work(rows: pd.DataFrame, short: pd.DataFrame) -> pd.DataFrame:
        keys = rows["key"].to_numpy(np.int64).view(np.uint64)
        short = short.iloc[np.argsort(short["key"].to_numpy(np.int64).view(np.uint64))]
        up_keys = short["key"].to_numpy(np.int64).view(np.uint64)
        up_n, up_total, up_kinds, up_below = (short[c].to_numpy() for c in ("n", "total", "kinds", "below"))
        for k in range(longest + 1, order + 1):
            level, at = np.unique(keys >> np.uint64(8 * (order - k)), return_inverse=True)
            n = np.bincount(at, weights=rows["n"], minlength=len(level))
            context, _ = pd.factorize(level & np.uint64((1 << (8 * k)) - 1))
            up = np.searchsorted(up_keys, level >> np.uint64(8))
            sums = lambda values: np.bincount(context, weights=values)[context]
            total, kinds = sums(n), sums(n > 0)
            left = up_total[up] - sums(np.where(n > 0, up_n[up], 0))
            below = _chances(up_n[up], left, up_kinds[up] - kinds, up_below[up])
            up_keys, up_n, up_total, up_kinds, up_below = level, n, total, kinds, below
        chance = _chances(up_n, up_total, up_kinds, up_below)
        return pd.DataFrame({"key": rows["key"], "value": np.log10(chance)[np.searchsorted(up_keys, keys)]})

    return work


def _probabilities(grams: DataFrame, order: int) -> DataFrame:
    """log10 probability of every (context, byte) that any text holds."""
    longest = min(order, SHORT)
    known = _short_levels(grams, order, longest)
    parts = max(1, math.ceil(grams.count() / PART_ROWS))

    def dealt(entries: DataFrame, bytes_held: int) -> DataFrame:
        recent = F.shiftrightunsigned("key", 8 * (bytes_held - longest)).bitwiseAND((1 << (8 * longest)) - 1)
        return entries.withColumn("part", F.pmod(F.xxhash64(recent), F.lit(parts)).cast("int")).groupBy("part")

    return dealt(grams, order).cogroup(dealt(known, longest)).applyInPandas(_long_levels(order, longest), "key long, value double")


def _summed(order: int):
    """Adds up, for each document of a chunk, the values that came back for its keys."""

    def add(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        texts = _normal(rows["text"])
        is_word = answers["word"].to_numpy(bool)
        keys, values = answers["key"].to_numpy(), answers["value"].to_numpy()
        grams, gram_values = pd.Index(keys[~is_word]), values[~is_word]
        words, counts = pd.Index(keys[is_word]), np.append(values[is_word], 0.0)
        out: dict[str, list[np.ndarray]] = {"n_tokens": [], "n_known": [], "count_logs": [], "score": []}
        for a, b in blocks(texts):
            lengths = np.array([len(t) for t in texts[a:b]])
            logs = gram_values[grams.get_indexer(_contexts(texts[a:b], order))]
            out["score"].append(np.add.reduceat(logs, np.cumsum(lengths) - lengths))
            block = Words(texts[a:b], lower=False)
            seen = counts[words.get_indexer(signed(block.keys[0]))]
            doc = np.repeat(np.arange(b - a), np.diff(block.bounds))
            out["n_tokens"].append(np.diff(block.bounds))
            out["n_known"].append(np.bincount(doc, weights=seen > 0, minlength=b - a))
            out["count_logs"].append(np.bincount(doc, weights=np.log10(seen + 0.5), minlength=b - a))
        columns = {k: np.concatenate(v) for k, v in out.items()}
        return pd.DataFrame({"doc_id": rows["doc_id"], "train": rows["train"], **columns})

    return add


def score_texts(docs: DataFrame, train, id_column: str = "doc_id", text_column: str = "text", order: int = 6, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Score every text with a model of the texts for which ``train`` holds.

    ``train`` is a condition on ``doc_id``.  Returns per row: doc_id, train,
    n_tokens (words and the end mark), n_known (tokens seen in training),
    train_tokens, base_score (log10 probability under smoothed token counts) and
    score (log10 probability under the byte model).  A missing or empty text is
    the end mark alone; repeated ids are scored row by row; without training
    texts every byte is equally likely.  ``order`` is the longest context in
    bytes, at most 6.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")
    rows = chunked(docs, id_column, text_column, chunk_bytes).withColumn("train", F.coalesce(train, F.lit(False)))
    rows = stored_in_buckets(rows.repartition("chunk"), "chunk")  # read three times, chunk by chunk
    asked = "chunk int, key long, n long"
    grams = stored_in_buckets(rows.groupBy("chunk").applyInPandas(_asked(order, words=False), asked).repartition("key"), "key")
    totals = stored(grams.groupBy("key").agg(F.sum("n").alias("n")))
    gram_answers = grams.join(stored(_probabilities(totals, order)), "key").select("chunk", "key", "value", F.lit(False).alias("word"))

    words = rows.groupBy("chunk").applyInPandas(_asked(order, words=True), asked)
    words = stored(words.withColumn("total", F.sum("n").over(Window.partitionBy("key"))).withColumn(
        "first", F.row_number().over(Window.partitionBy("key").orderBy("chunk")) == 1
    ))
    word_answers = words.where("total > 0").select("chunk", "key", F.col("total").cast("double").alias("value"), F.lit(True).alias("word"))
    # the end mark is a token too, seen once in every training text
    ends = rows.agg(F.count_if("train").alias("ends")).first()["ends"]
    seen = words.agg(F.sum("n").alias("n"), F.count_if(F.col("first") & (F.col("total") > 0)).alias("kinds")).first()
    train_tokens, kinds = (seen["n"] or 0) + ends, seen["kinds"] + (ends > 0)

    answers = gram_answers.unionAll(word_answers)
    summed = rows.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInPandas(
        _summed(order), "doc_id long, train boolean, n_tokens long, n_known long, count_logs double, score double"
    )
    tokens = F.col("n_tokens") + 1
    return summed.select(
        "doc_id",
        "train",
        tokens.alias("n_tokens"),
        (F.col("n_known") + int(ends > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("count_logs") + float(np.log10(ends + 0.5)) - tokens * float(np.log10(train_tokens + 0.5 * (kinds + 1)))).alias("base_score"),
        "score",
    )
