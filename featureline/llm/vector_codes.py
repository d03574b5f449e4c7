"""Vectors compressed to a few bytes by product codebooks, fitted with exact integers.

Every vector is cut into parts, and each part is replaced by the number of the
nearest entry in the codebook of its position.  Codebooks come from Lloyd's
rounds over all parts.  The parts live with the owner of their entry, dealt by
position, entry and a salt that spreads popular entries.  Owners add up their
members, which gives the next entries; only parts whose nearest entry changed
then move to another owner, all others stay where they are stored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureline.llm.corpus import stored

SCALE = 1024
LARGEST = 1 << 27  # components are held to this size, so that no distance overflows
SALTS = 64
_MEMBER = "position int, entry int, salt int, moved boolean, part array<int>"


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry of each part (the lowest of equal ones) and its exact squared distance."""
    found = np.empty(len(parts), np.int64)
    largest = max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0))
    exact = 4 * parts.shape[1] * int(largest) ** 2 < 1 << 53  # doubles hold every sum without rounding
    turned = entries.T.astype(np.float64)
    for at in range(0, len(parts), 4096):
        block = parts[at : at + 4096]
        if exact:
            found[at : at + 4096] = ((entries**2).sum(axis=1) - 2 * (block.astype(np.float64) @ turned)).argmin(axis=1)
        else:
            found[at : at + 4096] = np.stack([((block - entry) ** 2).sum(axis=1) for entry in entries], axis=1).argmin(axis=1)
    return found, ((parts - entries[found]) ** 2).sum(axis=1)


def _matrix(lists: pa.Array) -> np.ndarray:
    """The rows of a list column whose lists all have one length."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1) if len(lists) else np.empty((0, 1))


def _whole(vectors: pa.Array) -> np.ndarray:
    return np.clip(np.floor(_matrix(vectors).astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int64)


def _members(position, entry, salt, moved, parts) -> pa.RecordBatch:
    offsets = pa.array(np.arange(len(parts) + 1, dtype=np.int32) * parts.shape[1])
    lists = pa.ListArray.from_arrays(offsets, pa.array(parts.astype(np.int32).ravel()))
    columns = [pa.array(np.asarray(x, dtype=np.int32)) for x in (position, entry, salt)]
    return pa.RecordBatch.from_arrays([*columns, pa.array(moved), lists], ["position", "entry", "salt", "moved", "part"])


def _placed(codebooks: np.ndarray):
    """The parts of new vectors, each with its nearest entry."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, salt = _whole(batch.column(0)), batch.column(1).to_numpy()
            for position, parts in enumerate(np.split(vectors, len(codebooks), axis=1) if len(vectors) else ()):
                entry, _ = nearest(parts, codebooks[position])
                yield _members(np.full(len(parts), position), entry, salt, np.ones(len(parts), bool), parts)

    return place


def _assigned(codebooks: np.ndarray):
    """Members with their nearest entry now, and whether it is another one than before."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position, before, salt = (batch.column(i).to_numpy() for i in range(3))
            parts, entry = _matrix(batch.column(4)).astype(np.int64), before.copy()
            for p in np.unique(position):
                entry[position == p] = nearest(parts[position == p], codebooks[p])[0]
            yield _members(position, entry, salt, entry != before, parts)

    return assign


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and componentwise sum of an owner's members, per entry."""
    sums: dict[tuple[int, int], np.ndarray] = {}
    for batch in batches:
        if not len(batch):
            continue
        keys = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()], axis=1)
        parts = _matrix(batch.column(4)).astype(np.int64)
        order = np.lexsort(keys.T[::-1])
        keys, parts = keys[order], np.column_stack([np.ones(len(parts), np.int64), parts[order]])
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
        for key, total in zip(keys[starts].tolist(), np.add.reduceat(parts, starts)):
            sums[tuple(key)] = sums.get(tuple(key), 0) + total
    if sums:
        rows = [(*key, total.tolist()) for key, total in sums.items()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.int32()), pa.array([r[2] for r in rows], pa.list_(pa.int64()))],
            ["position", "entry", "sums"])


def _usable(table: DataFrame, id_column: str, vector_column: str, parts: int) -> tuple[DataFrame, int]:
    """Rows with a complete vector of the usual length, and that length (0 without any row)."""
    vector = F.col(vector_column)
    good = table.where(vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & (F.size(vector) > 0) & (F.size(vector) % parts == 0))
    first = good.agg(F.min(F.struct(F.col(id_column).isNull(), id_column, F.size(vector).alias("size"))).alias("least")).first()["least"]
    return (good.where(F.size(vector) == first["size"]), first["size"]) if first else (good, 0)


def fit_codebooks(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", parts: int = 4, entries: int = 256, rounds: int = 4) -> np.ndarray:
    """Codebooks as integers: position, entry, component.

    Components count as floor(1024 * x).  The first entries are the parts of the
    vectors with the least ids; in each round every part joins its nearest entry,
    and entries with members become the floor of their mean.  All vectors take
    part, except those that ``encode_vectors`` leaves out.
    """
    usable, size = _usable(table, id_column, vector_column, parts)
    if not size:
        return np.empty((parts, 0, 0), np.int64)
    first = usable.select(id_column, vector_column).orderBy(F.col(id_column).asc_nulls_last(), vector_column).limit(entries).collect()
    vectors = _whole(pa.array([r[1] for r in first], pa.list_(pa.float64())))
    codebooks = np.stack(np.split(vectors, parts, axis=1))
    width, owner = size // parts, ["position", "entry", "salt"]
    salted = usable.select(vector_column, F.pmod(F.xxhash64(id_column), F.lit(SALTS)).cast("int").alias("salt"))
    members = stored(salted.mapInArrow(_placed(codebooks), _MEMBER).repartition(*owner))
    for step in range(rounds):
        if step:
            assigned = stored(members.mapInArrow(_assigned(codebooks), _MEMBER))
            members = assigned.where("not moved").unionAll(assigned.where("moved").repartition(*owner))
        sums = members.mapInArrow(_summed, "position int, entry int, sums array<long>").groupBy("position", "entry")
        # one row per entry, so at most parts * entries rows come back
        for row in sums.agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(width + 1)]).alias("sums")).collect():
            total = np.array(row["sums"], dtype=np.int64)
            codebooks[row["position"], row["entry"]] = total[1:] // total[0]
    return codebooks


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def encode_vectors(table: DataFrame, codebooks: np.ndarray, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Columns vec_id, label, code (two hex digits per part) and error (squared distance) of every vector.

    Left out are vectors that are missing or empty, hold missing or non-finite
    components, or differ in length from the codebooks.  Rows that repeat are
    coded each.  Components beyond ``LARGEST`` count as that.
    """
    count, size = len(codebooks), codebooks.shape[0] * codebooks.shape[2]
    named = table.select(table[id_column].alias("vec_id"), table[label_column].alias("label"), table[vector_column].alias("embedding"))
    usable = named.where(F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & (F.size("embedding") == size) & (F.size("embedding") > 0))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = [nearest(part, book) for part, book in zip(np.split(_whole(batch.column(2)), count, axis=1), codebooks)]
                codes = np.stack([f[0] for f in found], axis=1).tolist()
                code = pa.array(["".join(f"{entry:02x}" for entry in row) for row in codes], pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), code, pa.array(sum(f[1] for f in found))], ["vec_id", "label", "code", "error"])

    label = named.schema["label"].dataType.simpleString()
    return usable.mapInArrow(encode, f"vec_id {named.schema['vec_id'].dataType.simpleString()}, label {label}, code string, error long")


def with_label_error(coded: DataFrame) -> DataFrame:
    """Add the error summed over all rows of the same label; rows without a label count together."""
    totals = coded.groupBy(F.col("label").alias("_of")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, coded["label"].eqNullSafe(totals["_of"])).drop("_of")
