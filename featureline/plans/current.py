"""A current-version table: one latest row per key, kept in buckets of keys.

A merge finds the buckets that the new deliveries touch, reads only those, keeps
the latest version of each key (an aggregation with map-side partial maxima, so
a key delivered very often costs no more than one partial per task) and writes
them to a folder of its own.  A snapshot is a small table that names the folder
of every bucket; untouched buckets keep the files they had.

The merge is idempotent and does not depend on the order in which loads arrive:
rerunning it, or merging the same loads in another order, gives the same table.
Files are never rewritten or deleted.  A merge takes effect when its snapshot is
complete, so a stopped one leaves the previous snapshot current.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureline.operators.versions import latest_per_key
from featureline.sources import fs
from featureline.spec import MANIFEST_COLUMNS

CURRENT_COLUMNS = (*MANIFEST_COLUMNS, "source_file", "loaded_at")
# A snapshot: one row with the table's schema and number of buckets, and one for each bucket that holds rows.
SNAPSHOT = "bucket int, folder string, schema string, buckets int"


class CurrentTable:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        key: str = "PassengerId",
        order: Sequence[str] = ("loaded_at", "line_no"),
        columns: Sequence[str] = CURRENT_COLUMNS,
        order_types: dict[str, str] | None = None,
        buckets: int = 32,
    ):
        """``buckets`` counts for a new table; choose it so that one task can write a bucket.  A stored table keeps its own."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.order = list(order)
        self.columns = list(columns)
        # Types of order columns that some inputs lack (a passengers row has no line number).
        self.order_types = order_types or {"line_no": "int"}
        self.buckets = buckets

    def _snapshots(self) -> list[str]:
        names = [n for n in fs.list_names(self.spark, self.path) if n.startswith("v")]
        return [n for n in names if fs.is_complete(self.spark, f"{self.path}/{n}")]

    def latest_snapshot(self) -> str | None:
        snaps = self._snapshots()
        if not snaps:
            return None
        newest = max(int(n[1:].split("-")[0]) for n in snaps)
        return sorted(n for n in snaps if int(n[1:].split("-")[0]) == newest)[0]

    def bucket_folders(self) -> dict[int, str]:
        """Where the current snapshot finds each bucket that holds rows."""
        return self._layout()[0]

    def _layout(self) -> tuple[dict[int, str], T.StructType | None, int]:
        """Folder of each bucket, schema of the stored rows and number of buckets."""
        snap = self.latest_snapshot()
        if snap is None:
            return {}, None, self.buckets
        rows = self.spark.read.schema(SNAPSHOT).parquet(f"{self.path}/{snap}").collect()
        table = next(r for r in rows if r.schema)
        return {r.bucket: r.folder for r in rows if r.folder}, T.StructType.fromJson(json.loads(table.schema)), table.buckets

    def _rows(self, folders: dict[int, str], schema: T.StructType) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/{folder}/_fl_bucket={b}" for b, folder in sorted(folders.items())])

    def merge(self, updates: DataFrame) -> str:
        """Merge ``updates`` into the table and return the new snapshot's name."""
        folders, schema, buckets = self._layout()
        incoming = updates
        stored_cols = [*self.columns, *[c for c in self.order if c not in self.columns]]
        for c in stored_cols:
            if c not in incoming.columns:
                incoming = incoming.withColumn(c, F.lit(None).cast(self.order_types.get(c, "string")))
        types = {f.name: f.dataType for f in schema or incoming.schema}
        incoming = incoming.select(*[F.col(c).cast(types[c]).alias(c) for c in stored_cols])
        # every file may hold nulls, whatever the first delivery promised
        schema = schema or T.StructType([T.StructField(c, types[c]) for c in stored_cols])

        bucket = F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int")
        touched = {r[0] for r in incoming.select(bucket).distinct().collect()}
        before = self._rows({b: f for b, f in folders.items() if b in touched}, schema)
        merged = latest_per_key(before.unionByName(incoming), self.key, self.order)

        snap = self.latest_snapshot()
        seq = 0 if snap is None else int(snap[1:].split("-")[0]) + 1
        name = f"v{seq:08d}-{uuid.uuid4().hex[:8]}"
        written = f"files/{name}"
        merged.withColumn("_fl_bucket", bucket).repartition("_fl_bucket").write.partitionBy("_fl_bucket").parquet(f"{self.path}/{written}")
        layout = [(b, f, None, None) for b, f in (folders | dict.fromkeys(touched, written)).items()]
        snapshot = self.spark.createDataFrame([(None, None, schema.json(), buckets), *layout], SNAPSHOT)
        snapshot.coalesce(1).write.mode("errorifexists").parquet(f"{self.path}/{name}")
        return name

    def read(self) -> DataFrame:
        """The current table: one row per key, in the table's columns."""
        folders, schema, _ = self._layout()
        if schema is None:
            raise FileNotFoundError(f"no complete snapshot under {self.path}")
        return self._rows(folders, schema).select(*self.columns)
