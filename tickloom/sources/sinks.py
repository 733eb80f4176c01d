"""Idempotent Parquet sinks that never expose partial loads to readers.

Each load is written to a hidden staging directory and then published, so a failed run leaves either no visible
changes or enough state to recover. Each table supports one writer at a time and remains plain Parquet.
"""

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import asdict, dataclass, field
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    concat_ws,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
)

from tickloom.clock import to_utc
from tickloom.functions.epoch import timestamp_literal, utc_date
from tickloom.session import defaults_applied
from tickloom.sources import files
from tickloom.sources.table import Table, cached, write_parquet

log = logging.getLogger(__name__)

# A segment holds at most 2**20 rows, which yields a file of tens of megabytes.
_SEGMENT_BITS = 20
# Broadcast the keys when deleting up to this many rows, to avoid shuffling the stored data.
_BROADCAST_REMOVALS = 1_000_000
# Without concurrent writers, Spark sorts each task's rows by the partition columns, even if already sorted.
_CONCURRENT_WRITER_OPTIONS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


class BatchOrigin(NamedTuple):
    """The micro-batch that produced a load. A stream that loses its checkpoint gets a new `writer` ID."""

    writer: str
    batch_no: int


class CheckpointMismatchError(ValueError):
    """Raised when a table does not match the checkpoint of the job writing to it."""


class AppendSink:
    """Sink for an append-only table. Each load has its own partition, and published files are never overwritten."""

    def __init__(self, spark: SparkSession, table: Table, path: str) -> None:
        self.spark = spark
        self.table = table
        self.path = path

    def folder_of(self, load_no: int) -> str:
        return files.join(self.path, f"load_no={load_no}")

    def has_load(self, load_no: int) -> bool:
        return files.exists(self.spark, self.folder_of(load_no))

    def last_load(self) -> int | None:
        names = files.list_dir(self.spark, self.path)
        return max(
            (
                int(name.partition("=")[2])
                for name in names
                if name.startswith("load_no=")
            ),
            default=None,
        )

    def admit(self, origin: BatchOrigin) -> None:
        """Register the stream that creates the table and reject any other, as batch numbers are the load numbers."""
        marker_path = files.join(self.path, "_writers", origin.writer)
        if not files.exists(self.spark, marker_path):
            if origin.batch_no or self.last_load() is not None:
                raise CheckpointMismatchError(
                    f"{self.path} was not written with this checkpoint; restore it or use a new table"
                )
            files.touch(self.spark, marker_path)

    def append(self, rows: DataFrame, load_no: int) -> None:
        """Stage and publish a load. If the load already exists, only move any remaining staged files."""
        staging_path = files.join(self.path, "_staged", str(load_no))
        if not self.has_load(load_no):
            write_parquet(rows.selectExpr(*self.table.columns), staging_path)
        files.move_into(self.spark, staging_path, self.folder_of(load_no))

    def read(self) -> DataFrame:
        """Read all loads, including the `load_no` partition column."""
        paths = [self.path] if files.exists(self.spark, self.path) else []
        return self.table.with_columns(load_no="bigint").read(self.spark, *paths)

    def read_loads(self, load_nos: Iterable[int]) -> DataFrame:
        """Read the given loads, skipping any that do not exist."""
        return self.table.read(
            self.spark, *(self.folder_of(n) for n in load_nos if self.has_load(n))
        )


@dataclass(frozen=True)
class Layout:
    """A table's partitioning scheme and its sort order within and across files.

    `partition_of` derives the `partition` column from the first column of `cluster_by`. A `segmented` table has a
    second partition level, where each segment holds one file's worth of a single load. Inserts then rewrite nothing,
    and deletes rewrite only the affected segments. Set `monotone` if `partition_of` is monotonic, so that sorting by
    `cluster_by` also sorts by partition.
    """

    partition: str
    partition_type: str
    partition_of: Callable[[Column], Column]
    cluster_by: tuple[str, ...]
    segmented: bool
    monotone: bool = False

    @classmethod
    def by_date(
        cls, partition: str, time_col: str, tiebreaker_col: str, segmented: bool = False
    ) -> "Layout":
        """Partition by UTC date. `tiebreaker_col` lets a heavily skewed timestamp span several files."""
        return cls(
            partition,
            "date",
            utc_date,
            (time_col, tiebreaker_col),
            segmented,
            monotone=True,
        )

    @classmethod
    def by_hash(
        cls, key: str, *sort_cols: str, shards: int, segmented: bool = False
    ) -> "Layout":
        """Hash-partition into a fixed number of shards, for tables queried by key rather than by time."""
        return cls(
            "shard",
            "int",
            lambda value: pmod(F.hash(value), lit(shards)),
            (key, *sort_cols),
            segmented,
        )

    @property
    def folder_types(self) -> dict[str, str]:
        return {self.partition: self.partition_type} | (
            {"segment": "string"} if self.segmented else {}
        )

    @property
    def folder(self) -> Column:
        """The partition path of a stored row, relative to the table root."""
        return concat_ws(
            "/", *(concat(lit(f"{name}="), name) for name in self.folder_types)
        )

    @property
    def partition_value(self) -> Column:
        return self.partition_of(col(self.cluster_by[0]))

    @property
    def order(self) -> tuple[str, ...]:
        """The global sort columns. Omits a monotonic partition column, as a low-cardinality first key sorts slowly."""
        return self.cluster_by if self.monotone else (self.partition, *self.cluster_by)

    def write(self, df: DataFrame, path: str, dynamic: bool = False) -> None:
        """Write `df`, preserving its row order. It must already contain the partition columns."""
        with defaults_applied(df.sparkSession, _CONCURRENT_WRITER_OPTIONS):
            write_parquet(df, path, list(self.folder_types), dynamic)


@dataclass
class LoadRecord:
    """Commit metadata for a load: its origin, the partitions to overwrite and the staged directories to move."""

    origin: Sequence | None = None
    notes: dict = field(default_factory=dict)
    replaces_all: bool = False
    replaced: list[str] = field(default_factory=list)
    moves: dict[str, str] = field(default_factory=dict)


class MergeSink:
    """Sink for a mutable table, updated one `load` at a time.

    Partition overwrites are not atomic, and the new rows are derived from the old ones. Each load is therefore staged
    in full, then committed by renaming a marker file to `staged`. Until the marker is `stored`, readers get the
    affected partitions from the staged copy, and the next writer uses that copy to finish publishing the load.
    """

    def __init__(
        self, spark: SparkSession, table: Table, folder: str, layout: Layout
    ) -> None:
        self.spark = spark
        self.table = table
        self.folder = folder
        self.layout = layout
        self.path = table.path_in(folder)
        self._state = files.join(folder, "_merges", table.name)

    def exists(self) -> bool:
        return self._progress() is not None

    def read(
        self, since: datetime | None = None, folders: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to `folders` or, if date-partitioned, to rows at or after `since`.

        Other partitions are pruned without listing their files.
        """
        return self.read_placed(since, folders).drop(*self.layout.folder_types)

    def read_placed(
        self, since: datetime | None = None, folders: Sequence[str] | None = None
    ) -> DataFrame:
        """Like `read`, but include the partition columns."""
        progress = self._progress()
        if progress is None:
            return self.scan(self.path, folders=[])
        record = self._record(progress[0]) if progress[1] == "staged" else LoadRecord()
        stored_df = self.scan(self.path, since, [] if record.replaces_all else folders)
        dfs = [
            (
                stored_df.filter(~self.layout.folder.isin(record.replaced))
                if record.replaced
                else stored_df
            )
        ]
        if record.replaces_all or record.replaced:
            dfs.append(self.scan(self.staged("rewritten"), since, folders))
        if "added" in record.moves:
            dfs.append(self.scan(self.staged("added"), since, folders))
        # File listing is done. Retry if a writer advanced meanwhile, as the files may span two table versions.
        return (
            reduce(DataFrame.union, dfs)
            if self._progress() == progress
            else self.read_placed(since, folders)
        )

    def scan(
        self,
        root: str,
        since: datetime | None = None,
        folders: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read the rows under `root` (the table or a staging directory), including the partition columns."""
        names = [""] if folders is None else folders
        if since is not None:
            min_partition = f"{self.layout.partition}={to_utc(since).date()}"
            names = files.list_dir(self.spark, root) if folders is None else folders
            names = [name for name in names if "=" in name and name >= min_partition]
        paths = [
            path
            for name in names
            if files.exists(self.spark, path := files.join(root, name))
        ]
        df = self.table.with_columns(**self.layout.folder_types).read(
            self.spark, *paths, root=root
        )
        return (
            df
            if since is None
            else df.filter(col(self.layout.cluster_by[0]) >= timestamp_literal(since))
        )

    def staged(self, name: str) -> str:
        return files.join(self._state, name)

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the sorted top-level partition directories for `rows`, one per date or shard."""
        values_df = rows.select(self.layout.partition_value).distinct()
        return sorted(
            f"{self.layout.partition}={value}" for (value,) in values_df.collect()
        )

    def resume(self) -> int | None:
        """Finish publishing any interrupted load and return the last load number, or None for a new table."""
        progress = self._progress()
        if progress is None:
            return None
        load_no, state = progress
        if state == "staged":
            self._store(load_no)
        return load_no

    def last_record(self) -> LoadRecord | None:
        load_no = self.resume()
        return None if load_no is None else self._record(load_no)

    def has_applied(
        self, origin: BatchOrigin | None, only_writer: bool = False
    ) -> bool:
        """Return whether `origin` produced the last load, meaning the batch is a replay.

        Raises `CheckpointMismatchError` if the table is missing after the stream's first batch or, with `only_writer`,
        if a different stream wrote it. Use `only_writer` for tables where reprocessing would double-count rows.
        """
        record = self.last_record()
        if origin is None:
            return False
        if (record is None and origin.batch_no) or (
            record and only_writer and record.origin[0] != origin.writer
        ):
            raise CheckpointMismatchError(
                f"{self.path} was not written with this checkpoint; rebuild it or use a new target"
            )
        return record is not None and record.origin == list(origin)

    @contextmanager
    def load(
        self,
        origin: BatchOrigin | None = None,
        number: int | None = None,
        **notes: object,
    ) -> Iterator["Load"]:
        """Yield a `Load` for staging changes and commit it on success. `number` defaults to the next load number."""
        last_load_no = self.resume()
        self.table.claim(self.spark, self.folder)
        if number is None:
            number = 0 if last_load_no is None else last_load_no + 1
        load = Load(self, number, LoadRecord(origin, notes))
        yield load
        files.write_json(self.spark, self._record_path(number), asdict(load.record))
        self._mark(number, "staged")
        self._store(number)

    def _store(self, load_no: int) -> None:
        record = self._record(load_no)
        if record.replaces_all or record.replaced:
            rewritten_path = self.staged("rewritten")
            self.layout.write(
                self.scan(rewritten_path), self.path, dynamic=not record.replaces_all
            )
            for name in record.replaced:
                if not files.exists(self.spark, files.join(rewritten_path, name)):
                    write_parquet(
                        self.table.read(self.spark), files.join(self.path, name)
                    )
        for name, destination in record.moves.items():
            files.move_into(
                self.spark, self.staged(name), files.join(self.folder, destination)
            )
        self.table.seal(self.spark, self.folder)
        self._mark(load_no, "stored")
        rewritten_count = "all" if record.replaces_all else len(record.replaced)
        log.info(
            "load %d of %s is stored, rewriting %s of its folders",
            load_no,
            self.path,
            rewritten_count,
        )

    def _record_path(self, load_no: int) -> str:
        return files.join(self._state, "loads", f"{load_no}.json")

    def _record(self, load_no: int) -> LoadRecord:
        return LoadRecord(**files.read_json(self.spark, self._record_path(load_no)))

    def _marker(self, load_no: int, state: str) -> str:
        return files.join(self._state, "marker", f"{load_no}.{state}")

    def _marked(self) -> tuple[int, str] | None:
        # Object stores rename by copying, so two markers can coexist. The one that sorts last is the latest.
        markers = (
            name.split(".")
            for name in files.list_dir(self.spark, files.join(self._state, "marker"))
        )
        return max(((int(load_no), state) for load_no, state in markers), default=None)

    def _progress(self) -> tuple[int, str] | None:
        """Return the last load number and its state, or None if the table was never written or has been deleted."""
        marker = self._marked()
        is_deleted = (
            marker and marker[1] == "stored" and not files.exists(self.spark, self.path)
        )
        return None if is_deleted and self._marked() == marker else marker

    def _mark(self, load_no: int, state: str) -> None:
        progress = self._marked()
        if progress is None:
            files.touch(self.spark, self._marker(load_no, state))
        else:
            files.rename(
                self.spark, self._marker(*progress), self._marker(load_no, state)
            )


@dataclass(frozen=True)
class Load:
    """Staged changes for a `MergeSink`. Supports at most one `add` and one overwrite operation.

    Rows are cached during staging. Pass `reread` to skip the cache when reading them twice is cheaper.
    """

    sink: MergeSink
    number: int
    record: LoadRecord

    def replace_all(self, rows: DataFrame, reread: bool = False) -> None:
        """Overwrite the entire table with `rows`."""
        if files.exists(self.sink.spark, self.sink.path):
            self.record.replaces_all = True
            self._stage_clustered(rows, "rewritten", reread)
        else:
            self.add(rows, reread)

    def add(self, rows: DataFrame, reread: bool = False) -> None:
        """Append `rows` as new files."""
        self._move_later("added", self.sink.path)
        self._stage_clustered(rows, "added", reread)

    def new_rows(self) -> DataFrame:
        """Read the rows staged by `add` or `replace_all`, including the partition columns."""
        return self.sink.scan(
            self.sink.staged("rewritten" if self.record.replaces_all else "added")
        )

    def replace_partitions(self, rows: DataFrame, partitions: Sequence[str]) -> None:
        """Overwrite the given partitions of an unsegmented table with `rows`."""
        if partitions:
            self.record.replaced = list(partitions)
            self._stage_clustered(rows, "rewritten")

    def remove(self, stale_df: DataFrame, key: Sequence[str]) -> None:
        """Delete the stored rows identified by the `key` columns and the `folder` column of `stale_df`."""
        layout = self.sink.layout
        with cached(stale_df.select(*key, "folder")) as deletes_df:
            delete_counts = dict(deletes_df.groupBy("folder").count().collect())
            self.record.replaced = sorted(delete_counts)
            if not delete_counts:
                return
            stored_df = self.sink.read_placed(folders=self.record.replaced)
            keys_df = deletes_df.select(*key)
            if sum(delete_counts.values()) <= _BROADCAST_REMOVALS:
                retained_df = stored_df.join(broadcast(keys_df), list(key), "left_anti")
            else:
                # Repartition after the shuffle join, or every task would write a file to every partition directory.
                shuffled_df = stored_df.join(keys_df, list(key), "left_anti")
                retained_df = shuffled_df.repartition(
                    *layout.folder_types
                ).sortWithinPartitions(*layout.order)
            layout.write(
                retained_df.select(stored_df.columns), self.sink.staged("rewritten")
            )

    def log(self, sink: AppendSink, rows: DataFrame) -> DataFrame:
        """Append `rows` to `sink` as part of this load, and return the staged rows.

        `sink` must be in the same data directory. The rows are written under this load's number.
        """
        if sink.has_load(self.number):
            raise CheckpointMismatchError(
                f"{sink.path} is ahead of {self.sink.path}; restore that or use a new target"
            )
        staging_path = self.sink.staged(sink.table.name)
        write_parquet(rows.selectExpr(*sink.table.columns), staging_path)
        self._move_later(sink.table.name, sink.folder_of(self.number))
        return sink.table.read(sink.spark, staging_path)

    def _move_later(self, name: str, destination: str) -> None:
        self.record.moves[name] = destination.removeprefix(
            files.join(self.sink.folder, "")
        )

    def _stage_clustered(
        self, rows: DataFrame, name: str, reread: bool = False
    ) -> None:
        layout = self.sink.layout
        cache_context = nullcontext if reread else cached
        # Range partitioning gives high-volume dates many tasks and low-volume dates one file.
        # Sampling the range boundaries takes an extra pass over the rows.
        with cache_context(rows.selectExpr(*self.sink.table.columns)) as source_df:
            partitioned_df = source_df.withColumn(
                layout.partition, layout.partition_value
            )
            partitioned_df = partitioned_df.repartitionByRange(
                *layout.order
            ).sortWithinPartitions(*layout.order)
            if layout.segmented:
                segment_id = shiftright(monotonically_increasing_id(), _SEGMENT_BITS)
                partitioned_df = partitioned_df.withColumn(
                    "segment", concat(lit(f"{self.number}_"), segment_id)
                )
            layout.write(partitioned_df, self.sink.staged(name))
