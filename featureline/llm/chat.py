"""Chat logs as training text, without the snapshots that longer logs contain.

A chat service often logs a conversation anew after each turn.  Every turn gets a
rolling hash of the conversation up to it; a conversation whose whole hash is
that of a shorter beginning of another one is such a snapshot and goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureline.llm.corpus import stored

START, STOP = "<|im_start|>", "<|im_end|>"


def format_chats(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Render each conversation that no other one continues.

    Returns conv_id, n_turns and text: per turn the start mark, the role, a line
    feed, the text and the end mark.  Turns are read in order of ``turn`` (rows
    without one come last, by role and text); exact copies of a row count once.
    A missing role reads ``unknown`` and a missing text is empty.  Of equal
    conversations the one with the least id stays; rows without an id are left
    out.
    """
    rows = turns.select(
        turns[conversation].alias("conv_id"),
        turns[turn].isNull().alias("unplaced"),
        turns[turn].alias("turn"),
        F.coalesce(turns[role], F.lit("unknown")).alias("role"),
        F.coalesce(turns[text], F.lit("")).alias("text"),
    ).where("conv_id is not null").distinct()
    listed = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("unplaced", "turn", "role", "text"))).alias("turns"))

    def rolling(seed: int):
        """Hashes of the conversation up to each turn."""
        start = F.array().cast("array<bigint>")
        return F.aggregate("turns", start, lambda done, t: F.concat(
            done, F.array(F.xxhash64(F.lit(seed), F.try_element_at(done, F.lit(-1)), F.size(done), t["role"], t["text"]))))

    hashed = stored(listed.select("conv_id", "turns", F.arrays_zip(rolling(1).alias("a"), rolling(2).alias("b")).alias("prefixes")))
    whole = hashed.select("conv_id", "turns", F.element_at("prefixes", -1).alias("whole"))
    shorter = hashed.select(F.explode(F.slice("prefixes", 1, F.size("prefixes") - 1)).alias("whole")).distinct()
    longest = whole.join(shorter, "whole", "left_anti")
    least = longest.groupBy("whole").agg(F.min("conv_id").alias("conv_id")).select("conv_id")
    rendered = F.array_join(F.transform("turns", lambda t: F.concat(F.lit(START), t["role"], F.lit("\n"), t["text"], F.lit(STOP))), "\n")
    return longest.join(least, "conv_id", "left_semi").select("conv_id", F.size("turns").alias("n_turns"), rendered.alias("text"))
