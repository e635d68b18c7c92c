"""A keyed table on plain Parquet: one row per key, replay-safe upserts.

Rows are spread over hash buckets of the key. An upsert merges only the
buckets its changes touch and writes them as a new version; a manifest that
names, for every bucket, the version holding its rows is written last, so
readers see either the old or the new table and never a half-written one.

Every row carries its ordering columns (for a topic: offset, then partition).
Per key the row with the greatest ordering wins, within a batch and across
batches, so changes may arrive split into batches in any way, and replaying a
batch leaves the table unchanged. Deleted keys stay as tombstones
(``_deleted``), so a replay of older changes cannot revive them.

Layout under ``root``::

    data/v=<version>/_p=<partition>/_b=<bucket>/*.parquet
    manifest/v=<version>/*.parquet      (_p, _b, data_version, num_buckets, rows)

``_p`` is the partition value in hexadecimal, so any value makes a valid path.

Assumes one writer at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.operators.latest import latest_per_key
from changeflow.sources import fs

DELETED = "_deleted"
_MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("_p", T.StringType()),
        T.StructField("_b", T.IntegerType()),
        T.StructField("data_version", T.LongType()),
        T.StructField("num_buckets", T.IntegerType()),
        T.StructField("rows", T.LongType()),
    ]
)


class KeyedTable:
    """A table of ``values`` keyed by ``keys`` and ordered by ``order``.

    ``partition_column``, when given, splits the table into independent
    tables, one per value (for example one per topic); each is stored in its
    own folders and can be read alone. A bucket holds about
    ``rows_per_bucket`` rows: every upsert first asks how many buckets the
    table will need, and doubles them as often as it takes, so the rewriting
    that growth costs stays in proportion to the rows added. ``num_buckets``
    fixes their number instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        order: Sequence[str],
        values: Sequence[str],
        num_buckets: int | None = None,
        partition_column: str | None = None,
        rows_per_bucket: int = 1_000_000,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.order = list(order)
        self.values = list(values)
        self.num_buckets = num_buckets
        self.partition_column = partition_column
        self.rows_per_bucket = rows_per_bucket
        self._own_versions: list[int] = []

    # -- versions -----------------------------------------------------------
    def version(self) -> int:
        """The latest published version; 0 for a table never written."""
        names = fs.child_names(self.spark, f"{self.root}/manifest")
        versions = sorted((int(n[2:]) for n in names if n.startswith("v=")), reverse=True)
        for v in versions:
            # A manifest counts once its write has committed.
            if fs.exists(self.spark, f"{self.root}/manifest/v={v}/_SUCCESS"):
                return v
        return 0

    def _manifest(self, version: int) -> DataFrame | None:
        if version == 0:
            return None
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{self.root}/manifest/v={version}")

    def _slot_path(self, data_version: int, part: str, bucket: int) -> str:
        return f"{self.root}/data/v={data_version}/_p={part}/_b={bucket}"

    def _columns(self) -> list[str]:
        cols = list(self.keys) + [c for c in self.values if c not in self.keys]
        if self.partition_column and self.partition_column not in cols:
            cols = [self.partition_column] + cols
        return cols + [o for o in self.order if o not in cols] + [DELETED]

    def _read_slots(self, slots: list[tuple[str, int, int]]) -> DataFrame | None:
        if not slots:
            return None
        paths = [self._slot_path(v, p, b) for p, b, v in sorted(slots)]
        return self.spark.read.parquet(*paths)

    # -- reads --------------------------------------------------------------
    def read(self, include_deleted: bool = False) -> DataFrame | None:
        """Current rows (without tombstones unless asked); None when empty.

        Only the manifest, one row per bucket, passes through the driver.
        """
        manifest = self._manifest(self.version())
        if manifest is None:
            return None
        slots = [(r["_p"], r["_b"], r["data_version"]) for r in manifest.collect()]
        rows = self._read_slots(slots)
        if rows is not None and not include_deleted:
            rows = rows.where(~F.col(DELETED))
        return rows

    def read_or_empty(self, schema: T.StructType) -> DataFrame:
        """Current rows in ``schema``'s columns; no rows for an empty table."""
        rows = self.read()
        if rows is None:
            return self.spark.createDataFrame([], schema)
        return rows.select(*schema.fieldNames())

    # -- writes -------------------------------------------------------------
    def _buckets_for(self, stored: dict[str, int], incoming: dict[str, int], current: int) -> int:
        """Buckets per partition value once the incoming rows are in."""
        largest = max(stored.get(p, 0) + incoming.get(p, 0) for p in {*stored, *incoming})
        buckets = max(1, current)
        while not self.num_buckets and buckets * self.rows_per_bucket < largest:
            buckets *= 2
        return self.num_buckets or buckets

    def _slot_columns(self, df: DataFrame, num_buckets: int) -> DataFrame:
        name = self.partition_column
        part = F.coalesce(F.hex(F.col(name).cast("string")), F.lit("null")) if name else F.lit("all")
        bucket = F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(num_buckets)).cast("int")
        return df.withColumn("_p", part).withColumn("_b", bucket)

    def upsert(self, changes: DataFrame) -> int:
        """Apply ``changes`` (keys, order, values and optionally ``_deleted``).

        Changes with a null key are refused by the caller beforehand. Returns
        the new version, or the current one when ``changes`` is empty.
        """
        if DELETED not in changes.columns:
            changes = changes.withColumn(DELETED, F.lit(False))
        cols = self._columns()
        group_keys = ([self.partition_column] if self.partition_column else []) + self.keys
        rest = [c for c in cols if c not in group_keys]
        current_version = self.version()
        manifest = self._manifest(current_version)
        # The latest row per key of the changes is computed once and kept.
        latest = latest_per_key(changes.select(*cols), group_keys, self.order, rest).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        try:
            # The manifest has one row per bucket and partition value: small, read once.
            slots = [] if manifest is None else manifest.collect()
            counted = self._slot_columns(latest, 1).groupBy("_p").count().collect()
            if not counted:
                return current_version
            stored: dict[str, int] = {}
            for r in slots:
                stored[r["_p"]] = stored.get(r["_p"], 0) + r["rows"]
            before = slots[0]["num_buckets"] if slots else 0
            num_buckets = self._buckets_for(stored, {r["_p"]: r["count"] for r in counted}, before)
            batch = self._slot_columns(latest, num_buckets)
            if num_buckets == before:
                touched = {(r["_p"], r["_b"]) for r in batch.select("_p", "_b").distinct().collect()}
            else:  # every row moves to its new bucket
                touched = {(r["_p"], r["_b"]) for r in slots}
            current = self._read_slots([(r["_p"], r["_b"], r["data_version"]) for r in slots if (r["_p"], r["_b"]) in touched])
            merged_input = batch
            if current is not None:
                merged_input = batch.unionByName(self._slot_columns(current.select(*cols), num_buckets))
            # Clustering on the slot satisfies the aggregation on slot and key,
            # so the merge costs one shuffle and each task writes whole buckets.
            merged = latest_per_key(
                merged_input.repartition("_p", "_b"), ["_p", "_b"] + group_keys, self.order, rest
            )
            new_version = current_version + 1
            (
                merged.select(*cols, "_p", "_b")
                .write.mode("overwrite")
                .partitionBy("_p", "_b")
                .parquet(f"{self.root}/data/v={new_version}")
            )
            data = self.spark.read.schema("_p string, _b int").parquet(f"{self.root}/data/v={new_version}")
            written = data.groupBy("_p", "_b").agg(F.count("*").alias("rows")).select(
                "_p",
                "_b",
                F.lit(new_version).cast("bigint").alias("data_version"),
                F.lit(num_buckets).cast("int").alias("num_buckets"),
                "rows",
            )
            kept = None if num_buckets != before else manifest.join(written, ["_p", "_b"], "left_anti")
            new_manifest = written if kept is None else kept.unionByName(written)
            (
                new_manifest.coalesce(1)
                .write.mode("overwrite")
                .parquet(f"{self.root}/manifest/v={new_version}")
            )
            self._own_versions.append(new_version)
            return new_version
        finally:
            latest.unpersist()

    def remove_old_versions(self, keep: int = 3) -> list[int]:
        """Delete the rows that no version among the newest ``keep`` uses; returns the versions left.

        Only what this object wrote is deleted: versions of an earlier run
        stay. A version loses its manifest before its rows and no kept version
        refers to what is deleted, so a removal may stop anywhere and be
        repeated. Readers of an older version must be done with it.
        """
        versions = sorted(int(n[2:]) for n in fs.child_names(self.spark, f"{self.root}/manifest") if n.startswith("v="))
        newest = self.version()
        old = [v for v in self._own_versions if v <= newest - keep]
        if old:
            kept = [f"{self.root}/manifest/v={v}" for v in versions if newest - keep < v <= newest or v not in self._own_versions]
            needed = {(r["data_version"], r["_p"], r["_b"]) for r in self.spark.read.schema(_MANIFEST_SCHEMA).parquet(*kept).distinct().collect()}
            for version in old:
                fs.delete(self.spark, f"{self.root}/manifest/v={version}")
                if self._remove_slots(version, needed):
                    self._own_versions.remove(version)
        return [v for v in versions if v not in old]

    def _remove_slots(self, version: int, needed: set[tuple[int, str, int]]) -> bool:
        """Delete the buckets written by ``version`` that are not ``needed``; whether none are left."""
        data = f"{self.root}/data/v={version}"
        slots = [(p[3:], int(b[3:])) for p in fs.child_names(self.spark, data) if p.startswith("_p=") for b in fs.child_names(self.spark, f"{data}/{p}") if b.startswith("_b=")]
        unused = [slot for slot in slots if (version, *slot) not in needed]
        if len(unused) == len(slots):
            fs.delete(self.spark, data)
            return True
        for part, bucket in unused:
            fs.delete(self.spark, self._slot_path(version, part, bucket))
        return False

    def read_version(self, version: int) -> DataFrame | None:
        """The rows of a version that is still kept, tombstones left out; None for version 0."""
        manifest = self._manifest(version)
        if manifest is None:
            return None
        rows = self._read_slots([(r["_p"], r["_b"], r["data_version"]) for r in manifest.collect()])
        return rows if rows is None else rows.where(~F.col(DELETED))
