"""Removal of text lines that repeat or nearly repeat an earlier line.

An exact set-similarity join over the words of each line.  Words are put in one
order, the longest first, as long words are rare.  Two lines whose word sets
reach the similarity then have two neighbouring words in common, with none
between them in either line, near the start of that order: each word that only
one of them holds parts one such pair.  Those pairs of words form the index.
Lines that meet in it must also agree in length and in a summary of their words
before their sets are compared exactly.

Every line is compared with the first one of each list of the index.  Lists are
never multiplied out: for the lines left over, semi joins ask whether an earlier
line of a list is similar, and stop at the first that is.  The index is built
one part after another and holds no text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureline.llm.corpus import stored

PARTS = 3  # the index is built in so many parts, of which one at a time takes up disk
GAPS = r"[\t-\r ]+"
AT = ["doc_id", "line_no"]
SUMMARY = ["low", "high"]
FIELDS = [*AT, "size", *SUMMARY]


def _words(text: Column) -> Column:
    """The words of a text, with empty ones where blanks touch; most lines hold no blanks but spaces."""
    return F.when(text.rlike(r"[\t-\r]"), F.split(text, GAPS)).otherwise(F.split(text, " "))


def _key(word: Column) -> Column:
    """A number for a word, smaller the longer it is: 7 bits for the length, 56 of a hash."""
    return F.shiftleft((127 - F.least(F.octet_length(word), F.lit(127))).cast("long"), 56).bitwiseOR(F.shiftrightunsigned(F.xxhash64(word), 8))


def _keys(line: Column) -> Column:
    """Keys of the different words of a line."""
    return F.array_distinct(F.array_remove(F.transform(_words(line), _key), _key(F.lit(""))))


def _leading(size: Column, percent: int) -> Column:
    """How many of its first words a line needs in the index to meet every similar line.

    Of sets with ``size`` and ``percent`` hundredths of that many words, each word
    in only one of them parts a pair of neighbours, and those of the longer line
    also move the next pair back.  At 50 or less no pair may be left, and single words serve.
    """
    if percent > 50:
        return F.floor(2 * size * (100 - percent) / 100 + 1e-6).cast("int") + 1
    return size - F.ceil(percent * size / 100 - 1e-6).cast("int") + 1


def _entries(words: Column, percent: int) -> Column:
    """Keys of the words, each with the one before it."""
    before = lambda i: F.coalesce(F.get(words, i - 1), F.lit(0)).cast("long") if percent > 50 else F.lit(0).cast("long")
    return F.transform(words, lambda w, i: F.shiftleft(before(i), 16).bitwiseXOR(w.cast("long").bitwiseAND(0xFFFFFFFF)))


def _summary(hashes: Column) -> list[Column]:
    """Parity of the words that fall into each of 128 cells; of 64 for lines of up to 64 words, which need no more."""
    bit = lambda w: F.call_function("shiftleft", F.lit(1).cast("long"), w.bitwiseAND(63).cast("int"))
    parity = lambda words: F.aggregate(words, F.lit(0).cast("long"), lambda s, w: s.bitwiseXOR(bit(w)))
    upper = F.when(F.size(hashes) > 64, parity(F.filter(hashes, lambda w: w.bitwiseAND(64) != 0))).otherwise(F.lit(0).cast("long"))
    return [parity(hashes).bitwiseXOR(upper).alias("low"), upper.alias("high")]


def _possible(percent: int) -> Column:
    """Whether a line and an earlier one (``_e``) may be similar, by their sizes and summaries."""
    sizes = F.col("size") + F.col("size_e")
    low, high = (F.col(b).bitwiseXOR(F.col(f"{b}_e")) for b in SUMMARY)
    alike = (F.col("size") > 64) == (F.col("size_e") > 64)
    different = F.when(alike, F.bit_count(low) + F.bit_count(high)).otherwise(F.bit_count(low.bitwiseXOR(high)))
    return (
        (F.least("size", "size_e") * (100 + percent) >= sizes * percent)
        & (different * (100 + percent) <= sizes * (100 - percent))
        & (F.struct("doc_id_e", "line_no_e") < F.struct(*AT))
    )


def _enough(percent: int) -> Column:
    """Whether the word sets of a line and an earlier one reach the similarity."""
    shared = F.size(F.array_intersect("words", "words_e"))
    return shared * (100 + percent) >= percent * (F.size("words") + F.size("words_e"))


def _earlier(lines: DataFrame) -> DataFrame:
    """The lines under the names that the earlier one has in a comparison."""
    return lines.select(*(F.col(c).alias(f"{c}_e") for c in lines.columns))


def _word_sets(places: DataFrame, texts: DataFrame) -> DataFrame:
    """Keys of all words of the lines at these places."""
    wanted = places.groupBy("doc_id").agg(F.collect_set("line_no").alias("wanted"))
    lines = texts.join(wanted.hint("merge"), "doc_id").select("wanted", "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return stored(lines.where(F.array_contains("wanted", F.col("line_no"))).select(*AT, _keys(F.col("line")).alias("words")).distinct())


def _near(first: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Places of the different lines that are similar to an earlier one."""
    index = first.select("at.*", "line.size", *(f"line.{b}" for b in SUMMARY), F.explode(_entries(F.col("line.words"), percent)).alias("entry"))
    same = Window.partitionBy("entry").orderBy(*AT).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    met = []  # lines with the first of their list if it may be similar, and whole lists of more than two
    for part in range(PARTS):
        lists = index.where(F.pmod("entry", F.lit(PARTS)) == part)
        lists = lists.select("*", F.first(F.struct(*FIELDS)).over(same).alias("first"), F.count("*").over(same).alias("n")).where("n > 1")
        lists = lists.select("entry", *FIELDS, "n", *(F.col("first")[c].alias(f"{c}_e") for c in FIELDS))
        head = F.when(_possible(percent), F.struct(*(F.col(f"{c}_e") for c in AT)))
        met.append(stored(lists.select("entry", *FIELDS, (F.col("n") > 2).alias("more"), head.alias("head")).where("more or head is not null")))
    met = reduce(DataFrame.unionAll, met)
    pairs = stored(met.where("head is not null").select(*AT, "head.*").distinct())

    # entries of lines to which an earlier one of the same list may be similar, and of those earlier ones
    lists = met.where("more").select("entry", *FIELDS)
    meet = (F.col("entry") == F.col("entry_e")) & _possible(percent)
    late = stored(lists.join(_earlier(lists), meet, "left_semi"))
    early = stored(_earlier(lists).join(late, meet, "left_semi"))

    places = [late.select(*AT), early.select(*(f"{c}_e" for c in AT)), pairs.select(*AT), pairs.select(*(f"{c}_e" for c in AT))]
    sets = _word_sets(reduce(DataFrame.unionAll, places).distinct(), texts)
    sets_e = _earlier(sets)
    near = stored(pairs.join(sets, AT).join(sets_e, [f"{c}_e" for c in AT]).where(_enough(percent)).select(*AT).distinct())

    # most repeats match the first line of one of their lists; only the others are compared with whole lists
    late = stored(late.join(near, AT, "left_anti"))
    early = early.join(late, meet, "left_semi").join(sets_e, [f"{c}_e" for c in AT])
    return near.unionAll(late.join(sets, AT).join(early, meet & _enough(percent), "left_semi").select(*AT).distinct())


def dedup_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 80, min_words: int = 1) -> DataFrame:
    """Remove every line whose word set has a Jaccard similarity of ``percent`` hundredths or more to an earlier line.

    Earlier means in a document with a smaller id, or before it in the same one.
    Lines without words stay, and so do those of fewer than ``min_words`` different ones.
    Returns the columns of ``docs`` with the shortened text, and
    ``n_lines_removed``, which must not exist yet.  Missing texts stay missing; a
    text that loses all lines becomes empty.  Rows that share an id lose the
    lines found at their common places.
    """
    if "n_lines_removed" in docs.columns:
        raise ValueError("the table already has a column n_lines_removed")
    texts = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text")).where("text is not null and doc_id is not null")

    # one row per different line: where it comes first, how many copies it has, and its first words
    lines = texts.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).where(F.length("line") >= 2 * min_words - 1)
    key = [F.xxhash64("line").alias("key"), F.xxhash64(F.lit(1), "line").alias("key2")]
    keyed = lines.select(*AT, *key, F.sort_array(_keys(F.col("line"))).alias("words"))
    size = F.size("words")
    first_words = F.transform(F.slice("words", 1, _leading(size, percent)), lambda w: F.hash(w))
    keyed = keyed.select(F.struct(*AT).alias("at"), "key", "key2", F.struct(size.alias("size"), *_summary(F.col("words")), first_words.alias("words")).alias("line"))
    first = stored(keyed.groupBy("key", "key2").agg(F.min("at").alias("at"), F.count("*").alias("copies"), F.first("line").alias("line")).where(F.col("line.size") >= min_words))

    near = _near(first, texts, percent).select(F.struct(*AT).alias("at"), F.lit(True).alias("near"))
    dropped = first.select("at", "copies", "key", "key2").join(near, "at", "left").where("near or copies > 1")
    places = lines.select(F.struct(*AT).alias("place"), *key).join(dropped, ["key", "key2"]).where("near or place <> at")
    gone = stored(places.groupBy(F.col("place.doc_id").alias("_id")).agg(F.collect_set("place.line_no").alias("_gone")))
    joined = docs.join(gone.hint("merge"), docs[id_column] == gone["_id"], "left")
    kept = F.array_join(F.filter(F.split(docs[text_column], "\n"), lambda _, i: ~F.array_contains("_gone", i)), "\n")
    removed = F.when(docs[text_column].isNull(), 0).otherwise(F.coalesce(F.size("_gone"), F.lit(0)))
    return joined.select(
        *(F.when(F.col("_gone").isNull(), docs[c]).otherwise(kept).alias(c) if c == text_column else docs[c] for c in docs.columns),
        removed.alias("n_lines_removed"),
    )
