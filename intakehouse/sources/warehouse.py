"""Versioned warehouse storage on immutable Parquet files.

::

    <root>/<layer>/<table>/<unique name>/            the output of one write
    <root>/<layer>/<table>/<unique name>/bucket=3/   one partition of a write
    <root>/releases/00000007.json                    the folders of each table in release 7
    <root>/drafts/00000008/00000002.json             saved progress towards release 8

Writes go to new folders and become visible only once a release references them. All tables of a
run are therefore published atomically, and a failed run leaves the last release intact. Only one
writer is supported at a time; if two jobs overlap, the second to publish fails.
"""

import json
from datetime import UTC, datetime
from itertools import chain
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intakehouse.operators.joins import anti_join, union_all
from intakehouse.operators.surrogate_keys import highest_key
from intakehouse.sources.files import Folder
from intakehouse.sources.tables import Table

# Config key and default for the number of buckets in a new warehouse.
BUCKETS_SETTING = "spark.intakehouse.buckets"
DEFAULT_BUCKETS = 16

# How many files a task may write concurrently before it falls back to sorting by partition.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = "32"

# Partitions other than the numbered buckets: immutable rows, and unbucketed live (mutable) rows.
_SETTLED, _LIVE = "settled", "live"

# A subset of a table's buckets, or None for the whole table.
Buckets = frozenset[int] | None


class Warehouse:
    """One run's view of a warehouse: the latest release plus the run's own writes.

    Attributes:
        run_ts: The run timestamp (UTC), used to stamp all rows that the run writes.
        release: The release number that the view is based on, or 0 before the first release.
        marks: Small JSON metadata values that jobs publish together with their tables, such as how
            much of their input they have merged.
        all_buckets: The bucket IDs shared by all tables, so equal keys get the same bucket ID.
    """

    def __init__(self, spark: SparkSession, root: str, run_ts: datetime | None = None):
        self.spark = spark
        self.root = Folder(spark, root)
        self.run_ts = run_ts or datetime.now(UTC).replace(tzinfo=None)
        self.marks: dict = {}
        self._parts: dict[str, list[str]] = {}
        self._scans: dict[tuple, DataFrame] = {}
        self._releases = self.root / "releases"
        self.release = _find_latest_file_number(self._releases)
        if self.release:
            self._restore(self._releases, self.release)
        num_buckets = int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
        self.all_buckets = frozenset(
            range(self.marks.setdefault("buckets", num_buckets))
        )

    def has(self, table: Table) -> bool:
        """Return whether the table exists in this view, either written or attached."""
        return table.name in self._parts

    def read(self, table: Table) -> DataFrame:
        """Read a snapshot of the table, empty if it doesn't exist. Later writes don't affect it."""
        return self._scan(table, *self._parts.get(table.name, ()))

    def read_live(self, table: Table, buckets: Buckets = None) -> DataFrame:
        """Read the live (mutable) rows in the given buckets, pruning all other partitions."""
        df = self._scan(table, *self._live_parts(table, buckets))
        return df.filter(self._is_live(table, buckets))

    def read_new(self, table: Table, consumer: str) -> DataFrame:
        """Read the rows written to the table since this consumer's previous call."""
        parts = self._parts.get(table.name, [])
        progress_key = f"{consumer}.{table.name}"
        seen, self.marks[progress_key] = set(self.marks.get(progress_key, ())), parts
        return self._scan(table, *(part for part in parts if part not in seen))

    def used_keys(self, table: Table) -> DataFrame:
        """Return the table's maximum surrogate key if recorded, otherwise all surrogate keys."""
        max_key = self.marks.get(_max_key_property(table))
        if max_key is None:
            return self.read(table).select(table.surrogate)
        return self.spark.range(max_key, max_key + 1, numPartitions=1).toDF(
            table.surrogate
        )

    def buckets_of(self, table: Table, *dfs: DataFrame) -> Buckets:
        """Return the buckets that the rows hash to, or None if the table has no bucket key."""
        if not table.bucket_key:
            return None
        bucket_ids = union_all(df.select(self._bucket(table)) for df in dfs).distinct()
        return frozenset(bucket_id for (bucket_id,) in bucket_ids.collect())

    def attach(self, table: Table, path: str) -> None:
        """Register existing Parquet data as part of the table, without copying or changing it."""
        self._set(
            table, [*self._parts.get(table.name, ()), Folder(self.spark, path).uri]
        )

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table. ``df`` may be derived from the table itself."""
        self._set(table, [self._write(table, df)])

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows without rewriting existing data."""
        self._set(table, [*self._parts.get(table.name, ()), self._write(table, df)])

    def replace_live(
        self,
        table: Table,
        df: DataFrame,
        buckets: Buckets = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the rows that ``read_live`` returns with new rows for the same buckets.

        Other partitions are unchanged, and any unpartitioned data is rewritten as partitioned.
        Disable ``rebalance`` if the partitions of ``df`` are already well sized: this avoids a
        shuffle, and each task writes one file per bucket.
        """
        if buckets is None and not table.live_flag:
            self.replace(table, df)
        elif buckets is None or buckets:
            old_parts = self._live_parts(table, buckets)
            df = table.conform(df, self.run_ts)
            coarser_partitions = ("",) if buckets is None else ("", _LIVE)
            unbucketed = self._scan(
                table,
                *(
                    part
                    for part in old_parts
                    if _get_partition_name(part) in coarser_partitions
                ),
            )
            df = df.union(
                unbucketed.filter(~self._is_live(table, buckets).eqNullSafe(True))
            )
            new_parts = self._write_partitions(table, df, bool(buckets), rebalance)
            keys = self.used_keys(table) if buckets and table.surrogate else None
            self._set(
                table,
                [
                    *sorted(set(self._parts.get(table.name, ())) - set(old_parts)),
                    *new_parts,
                ],
            )
            if keys:
                keys = keys.union(self._scan(table, *new_parts).select(table.surrogate))
                self.marks[_max_key_property(table)] = highest_key(
                    keys, table.surrogate
                )

    def upsert(self, table: Table, df: DataFrame, rebalance: bool = True) -> None:
        """Upsert rows by primary key. Materialise ``df`` first, as it is read more than once."""
        df = table.conform(df, self.run_ts)
        buckets = self.buckets_of(table, df)
        unchanged = anti_join(self.read_live(table, buckets), df, table.key)
        self.replace_live(table, unchanged.union(df), buckets, rebalance)

    def drop(self, table: Table) -> None:
        """Drop the table from future releases. Its files are retained for earlier releases."""
        self._set(table, [])
        del self._parts[table.name]

    def publish(self) -> None:
        """Atomically commit this view's writes as a new release."""
        self._save(self._releases, self.release + 1)
        self.release += 1

    def save_draft(self) -> None:
        """Checkpoint the writes so far for ``resume_draft``, without publishing them."""
        drafts = self._drafts()
        self._save(drafts, _find_latest_file_number(drafts) + 1)

    def resume_draft(self) -> bool:
        """Restore an interrupted run's writes, marks and timestamp. Return False if no draft."""
        drafts = self._drafts()
        latest_draft = _find_latest_file_number(drafts)
        if latest_draft:
            self.run_ts = self._restore(drafts, latest_draft)
        return bool(latest_draft)

    def unused_folders(self) -> list[str]:
        """List the data folders from earlier runs that this release no longer references.

        Nothing is deleted here: the retention period for old releases is up to the operator.
        """
        referenced = {
            part for part in chain(*self._parts.values()) if not _is_external(part)
        }
        partitioned = {
            part.rpartition("/")[0] for part in referenced if _get_partition_name(part)
        }
        parents = {part.rpartition("/")[0] for part in referenced | partitioned}
        existing = (
            f"{parent}/{name}"
            for parent in parents
            for name in (self.root / parent).names()
        )
        return [
            f"{self.root.uri}/{folder}"
            for folder in sorted(set(existing) - referenced - partitioned)
            if "/_" not in folder and folder.split("/")[2] < f"{self.release + 1:08d}"
        ]

    def _drafts(self) -> Folder:
        return self.root / f"drafts/{self.release + 1:08d}"

    def _set(self, table: Table, parts: list[str]) -> None:
        self._parts[table.name] = parts
        self.marks.pop(_max_key_property(table), None)

    def _bucket(self, table: Table) -> Column:
        key = F.col(table.bucket_key).cast(table.columns[table.bucket_key])
        return F.pmod(F.xxhash64(key), len(self.all_buckets)).alias("bucket")

    def _is_live(self, table: Table, buckets: Buckets = None) -> Column:
        is_live = F.col(table.live_flag) if table.live_flag else F.lit(True)
        if buckets in (None, self.all_buckets):
            return is_live
        return is_live & self._bucket(table).isin(sorted(buckets))

    def _live_parts(self, table: Table, buckets: Buckets) -> list[str]:
        partitions = {
            "",
            _LIVE,
            *map(str, self.all_buckets if buckets is None else buckets),
        }
        return [
            part
            for part in self._parts.get(table.name, ())
            if _get_partition_name(part) in partitions
        ]

    def _scan(self, table: Table, *parts: str) -> DataFrame:
        """Return a memoised scan. Folders are immutable, so their files are listed only once."""
        if (table, parts) not in self._scans:
            paths = (
                part if _is_external(part) else f"{self.root.uri}/{part}"
                for part in parts
            )
            self._scans[table, parts] = table.scan(self.spark, *paths)
        return self._scans[table, parts]

    def _new_part(self, table: Table) -> str:
        return f"{table.layer}/{table.name}/{self.release + 1:08d}-{uuid4().hex[:12]}"

    def _write(self, table: Table, df: DataFrame) -> str:
        part = self._new_part(table)
        table.conform(df, self.run_ts).write.parquet(f"{self.root.uri}/{part}")
        return part

    def _write_partitions(
        self, table: Table, df: DataFrame, bucketed: bool, rebalance: bool
    ) -> list[str]:
        part = self._new_part(table)
        live_partition = (
            self._bucket(table).cast("string") if bucketed else F.lit(_LIVE)
        )
        df = df.withColumn(
            "bucket", F.when(self._is_live(table), live_partition).otherwise(_SETTLED)
        )
        if bucketed and rebalance:
            # Rebalancing keeps the file count per bucket low and splits skewed buckets.
            df = df.hint("rebalance", "bucket")
        elif bucketed:
            conf = self.spark.conf
            conf.set(_OPEN_FILES_SETTING, conf.get(_OPEN_FILES_SETTING, _OPEN_FILES))
        df.write.partitionBy("bucket").parquet(f"{self.root.uri}/{part}")
        return [f"{part}/{name}" for name in (self.root / part).names() if "=" in name]

    def _save(self, folder: Folder, number: int) -> None:
        state = {
            "run_ts": self.run_ts.isoformat(),
            "parts": self._parts,
            "marks": self.marks,
        }
        folder.add_text(_file_name(number), json.dumps(state, indent=1))

    def _restore(self, folder: Folder, number: int) -> datetime:
        state = json.loads(folder.read_text(_file_name(number)))
        if "patches" in state:
            raise ValueError(
                f"{self.root.uri} is of version 0.1; export it there, and restore"
            )
        self._parts, self.marks = state["parts"], state["marks"]
        return datetime.fromisoformat(state["run_ts"])


def _get_partition_name(part: str) -> str:
    """Return a folder's partition name, or an empty string if it is unpartitioned or external."""
    return "" if _is_external(part) else part.partition("/bucket=")[2]


def _max_key_property(table: Table) -> str:
    return f"highest_key.{table.name}"


def _is_external(part: str) -> bool:
    """Return whether the path is a URI (attached data) rather than relative to the root."""
    return ":/" in part


def _file_name(number: int) -> str:
    return f"{number:08d}.json"


def _find_latest_file_number(folder: Folder) -> int:
    """Find the latest file number without a listing. Files are numbered from 1 with no gaps."""
    latest, step = 0, 1
    while step:
        if folder.holds(_file_name(latest + step)):
            latest, step = latest + step, step * 2
        else:
            step //= 2
    return latest
