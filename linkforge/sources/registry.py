"""The registry store: a base table plus appended, committed batches.

Layout below ``root``::

    batches/batch_id=<n>/part-*.parquet    rows appended by batch n
    snapshots/<seq>-upto-<n>/part-*.parquet  compacted copies (with batch_id)
    covered/<seq>-upto-<n>/part-*.parquet  ids of the batches a snapshot holds

A batch is visible once Spark's ``_SUCCESS`` marker exists in its folder, so a
reader never picks up a batch that is still being written, and appending a
batch id that is already committed writes nothing (replays are harmless).  A
batch sees only the base and the batches with smaller ids, so replaying batch
``n`` recomputes exactly what it computed the first time.

Parquet enforces no unique keys: the jobs that append (shorten, import) check
uniqueness against the registry they read, which holds only with one writer
per registry at a time.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkforge import schemas
from linkforge.sources import fs
from linkforge.sources.tables import read_links

_SNAPSHOT = re.compile(r"^(\d+)-upto-(-?\d+)$")
BASE_BATCH_ID = -1
_WITH_BATCH = T.StructType(schemas.LINKS.fields + [T.StructField("batch_id", T.LongType())])


@dataclass
class Registry:
    """A link registry: ``base`` tables (read-only) and batches under ``root``."""

    spark: SparkSession
    root: str
    base: list[str] = field(default_factory=list)
    _base_checked: bool = field(default=False, init=False, repr=False)

    @property
    def batches_path(self) -> str:
        return f"{self.root.rstrip('/')}/batches"

    @property
    def snapshots_path(self) -> str:
        return f"{self.root.rstrip('/')}/snapshots"

    @property
    def covered_path(self) -> str:
        return f"{self.root.rstrip('/')}/covered"

    def batch_path(self, batch_id: int) -> str:
        return f"{self.batches_path}/batch_id={int(batch_id)}"

    # -- listing ---------------------------------------------------------
    def covered_batches(self) -> set[int]:
        """Ids of the batches that the latest snapshot holds, empty ones included."""
        snapshot = self.latest_snapshot()
        if snapshot is None:
            return set()
        record = f"{self.covered_path}/{snapshot[0].rsplit('/', 1)[1]}"
        return {r[0] for r in self.spark.read.schema("batch_id long").parquet(record).collect()}

    def committed_batches(self, after: int | None = None, before: int | None = None) -> list[int]:
        """Committed batch ids, optionally only those in ``(after, before)``.

        Batches held by a snapshot count also when their folders are gone.
        """
        covered = self.covered_batches()
        inside = {b for b in covered if (after is None or b > after) and (before is None or b < before)}
        return sorted(inside | set(self._folders(covered, after, before)))

    def _folders(self, covered: set[int], after: int | None = None, before: int | None = None) -> list[int]:
        """Committed batch folders that no snapshot covers.

        Ids are compared by folder name first, so covered folders cost no
        commit-marker lookup.
        """
        ids = []
        for name in fs.list_dirs(self.spark, self.batches_path):
            if not name.startswith("batch_id="):
                continue
            bid = int(name.split("=", 1)[1])
            if bid in covered or (after is not None and bid <= after) or (before is not None and bid >= before):
                continue
            if fs.is_committed(self.spark, self.batch_path(bid)):
                ids.append(bid)
        return sorted(ids)

    def has_batch(self, batch_id: int) -> bool:
        return fs.is_committed(self.spark, self.batch_path(batch_id)) or int(batch_id) in self.covered_batches()

    def latest_snapshot(self) -> tuple[str, int] | None:
        best = None
        for name in fs.list_dirs(self.spark, self.snapshots_path):
            m = _SNAPSHOT.match(name)
            path = f"{self.snapshots_path}/{name}"
            if m and fs.is_committed(self.spark, path):
                key = (int(m.group(1)), path, int(m.group(2)))
                best = key if best is None or key > best else best
        return None if best is None else (best[1], best[2])

    # -- reading ---------------------------------------------------------
    def read_with_batch(self, before: int | None = None) -> DataFrame:
        """All visible rows with their ``batch_id`` (-1 for base rows)."""
        parts: list[DataFrame] = []
        snapshot = self.latest_snapshot()
        if snapshot is not None:
            rows = self.spark.read.schema(_WITH_BATCH).parquet(snapshot[0])
            if before is not None:
                rows = rows.filter(F.col("batch_id") < before)
            parts.append(rows)
        elif self.base:
            if not self._base_checked:
                read_links(self.spark, self.base)
                self._base_checked = True
            rows = self.spark.read.schema(schemas.LINKS).parquet(*self.base)
            parts.append(rows.withColumn("batch_id", F.lit(BASE_BATCH_ID).cast("long")))
        ids = self._folders(self.covered_batches(), before=before)
        if ids:
            batch_rows = (
                self.spark.read.schema(schemas.LINKS)
                .option("basePath", self.batches_path)
                .parquet(*[self.batch_path(b) for b in ids])
            )
            parts.append(batch_rows.withColumn("batch_id", F.col("batch_id").cast("long")))
        if not parts:
            return self.spark.createDataFrame([], _WITH_BATCH)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def read_batch(self, batch_id: int) -> DataFrame:
        """Rows of one committed batch."""
        if int(batch_id) in self.covered_batches():
            rows = self.spark.read.schema(_WITH_BATCH).parquet(self.latest_snapshot()[0])
            return rows.filter(F.col("batch_id") == int(batch_id)).drop("batch_id")
        return self.spark.read.schema(schemas.LINKS).parquet(self.batch_path(batch_id))

    def read(self, before: int | None = None) -> DataFrame:
        """The registry rows visible to a batch with id ``before`` (all if None)."""
        return self.read_with_batch(before).select(*schemas.LINK_COLUMNS)

    # -- writing ---------------------------------------------------------
    def append(self, rows: DataFrame, batch_id: int) -> bool:
        """Append ``rows`` as batch ``batch_id``; False if it was already committed.

        A folder left by an interrupted attempt (no ``_SUCCESS``) is replaced.
        Rows of other batches are never rewritten.
        """
        if int(batch_id) < 0:
            raise ValueError("batch ids start at 0")
        if self.has_batch(batch_id):
            return False
        out = rows.select(*[F.col(f.name).cast(f.dataType) for f in schemas.LINKS.fields])
        out.write.mode("overwrite").parquet(self.batch_path(batch_id))
        return True

    def append_batches(self, rows: DataFrame, batch_ids: list[int]) -> list[int]:
        """Append ``rows`` (with a ``batch_id`` column) as several batches in one write.

        Only ``batch_ids`` not yet committed are written; their folders are
        replaced (dynamic partition overwrite) and then committed one by one
        in ascending order by writing each folder's ``_SUCCESS`` marker, so
        the committed batches always form a prefix of the list.  Returns the
        ids written.
        """
        todo = sorted({int(b) for b in batch_ids} - set(self.committed_batches()))
        if not todo:
            return []
        if todo[0] < 0:
            raise ValueError("batch ids start at 0")
        out = rows.filter(F.col("batch_id").isin(todo)).select(
            *[F.col(f.name).cast(f.dataType) for f in schemas.LINKS.fields], F.col("batch_id").cast("long")
        )
        n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        (
            out.repartitionByRange(n, "batch_id", "entry")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.batches_path)
        )
        for bid in todo:
            fs.write_marker(self.spark, f"{self.batch_path(bid)}/_SUCCESS")
        return todo

    def compact(self) -> str:
        """Write all visible rows as one snapshot and return its folder.

        The snapshot becomes visible atomically with its ``_SUCCESS`` marker;
        until then readers keep using the previous files.  The ids of its
        batches are recorded first, so that a batch with a lower id that is
        appended later is still read.  Rows are range
        partitioned by ``entry`` so files are few, similar in size, and carry
        tight ``entry`` statistics.  Batch folders are left in place.
        """
        committed = self.committed_batches()
        snapshot = self.latest_snapshot()
        upto = max(committed) if committed else (snapshot[1] if snapshot else BASE_BATCH_ID)
        seqs = [int(m.group(1)) for m in map(_SNAPSHOT.match, fs.list_dirs(self.spark, self.snapshots_path)) if m]
        seq = (max(seqs) + 1) if seqs else 0
        name = f"{seq:06d}-upto-{upto}"
        path = f"{self.snapshots_path}/{name}"
        rows = self.read_with_batch(before=upto + 1)
        ids = self.spark.createDataFrame([(b,) for b in committed], "batch_id long")
        ids.coalesce(1).write.mode("overwrite").parquet(f"{self.covered_path}/{name}")
        n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        rows.repartitionByRange(n, "entry").sortWithinPartitions("entry").write.mode("overwrite").parquet(path)
        return path
