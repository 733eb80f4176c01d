"""Parquet tables with explicit schemas, for batch and streaming reads."""

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tickloom.session import defaults_applied, get_local_mode_options
from tickloom.sources import files

# Spark's default timestamp encoding has no statistics, which prevents data skipping on time filters.
PARQUET_OPTIONS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
_MANAGED_MARKER = "_MANAGED"
# Choosing a compression scheme per column costs more than the few reads of a short-lived cache.
_CACHE_OPTIONS = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}

# Strategy for materializing an intermediate DataFrame that is read more than once.
Materializer = Callable[[DataFrame], DataFrame]


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), dynamic: bool = False
) -> None:
    """Overwrite `path` with `rows`. If `dynamic`, overwrite only the partitions present in `rows`."""
    options = {
        "partitionOverwriteMode": "dynamic" if dynamic else "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    with defaults_applied(rows.sparkSession, PARQUET_OPTIONS):
        rows.write.options(**options).parquet(
            path, mode="overwrite", partitionBy=list(partition_by)
        )


@dataclass(frozen=True)
class Table:
    """A table's name and schema. It is stored in a data directory as the file or directory `<name>.parquet`.

    `folder_types` declares the partition columns, outermost first, that a job may use when appending.
    """

    name: str
    types: dict[str, str]
    folder_types: dict[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())

    def with_columns(self, **types: str) -> "Table":
        return Table(self.name, {**self.types, **types})

    def path_in(self, folder: str) -> str:
        return files.join(folder, f"{self.name}.parquet")

    def read(
        self, spark: SparkSession, *paths: str, root: str | None = None
    ) -> DataFrame:
        """Read the declared columns from `paths`, or return an empty DataFrame if no paths are given.

        `root` is the base path for partition discovery.
        """
        reader = spark.read.schema(self.schema).options(
            **({"basePath": root} if root and paths else {})
        )
        with defaults_applied(spark, get_local_mode_options(spark)):
            return reader.parquet(*paths).selectExpr(*self.columns)

    def read_from(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read this table from a data directory. Raises `FileNotFoundError` if an overwrite is incomplete."""
        path = self.path_in(folder)
        if files.exists(spark, self._claim_path(folder)) and not files.exists(
            spark, files.join(path, _MANAGED_MARKER)
        ):
            raise FileNotFoundError(
                f"{path} is not complete; wait for the job that writes it, or run that again"
            )
        return self.read(spark, path)

    def read_stream(
        self, spark: SparkSession, path: str, max_files_per_trigger: int | None = None
    ) -> DataFrame:
        """Stream the files added to `path`, reading at most `max_files_per_trigger` per micro-batch."""
        # Declare partition columns up front: a stream fails if they appear later, as when it starts on an empty table.
        reader = spark.readStream.schema(self.with_columns(**self.folder_types).schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if files.is_file(spark, path):
            # The file source requires a directory or glob, so use a glob that matches only this file.
            path = re.sub(r"[^/]+$", r"{\g<0>}", path)
        return reader.parquet(path).selectExpr(*self.columns)

    def claim(self, spark: SparkSession, folder: str) -> str:
        """Register the table for writing and return its path. Raises `FileExistsError` if unmanaged data is there."""
        path = self.path_in(folder)
        marker_path = self._claim_path(folder)
        if not files.exists(spark, marker_path):
            if files.exists(spark, path) and not files.exists(
                spark, files.join(path, _MANAGED_MARKER)
            ):
                raise FileExistsError(
                    f"will not replace {path}, which no earlier run of this job created"
                )
            files.touch(spark, marker_path)
        return path

    def seal(self, spark: SparkSession, folder: str) -> None:
        """Mark the table as complete and managed. The marker is inside the table, so it survives loss of job state."""
        files.touch(spark, files.join(self.path_in(folder), _MANAGED_MARKER))

    def replace(self, rows: DataFrame, folder: str) -> DataFrame:
        """Overwrite this table in `folder` with `rows` and read it back."""
        path = self.claim(rows.sparkSession, folder)
        write_parquet(rows.selectExpr(*self.columns), path)
        self.seal(rows.sparkSession, folder)
        return self.read(rows.sparkSession, path)

    def _claim_path(self, folder: str) -> str:
        return files.join(folder, "_tables", self.name)


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite table `name` in `folder` with `rows`, using the DataFrame's schema, and read it back."""
    return Table(name, dict(rows.dtypes)).replace(rows, folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` until the context exits. Lost partitions are recomputed from lineage."""
    # Spark does not coalesce the partitions of a cached DataFrame.
    with defaults_applied(
        rows.sparkSession, _CACHE_OPTIONS | get_local_mode_options(rows.sparkSession)
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def spooled(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `cached`, but persist to disk only, so the data never competes with tasks for memory."""
    with defaults_applied(rows.sparkSession, _CACHE_OPTIONS):
        rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def caching() -> Iterator[Materializer]:
    """Yield a `Materializer` that caches each DataFrame until the context exits."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(cached(rows))


def unkept(rows: DataFrame) -> DataFrame:
    """No-op `Materializer`. Spark reuses a shuffle within a query unless there is a cache upstream of it."""
    return rows


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Materialize `rows` as Parquet in the shared working directory and read it back.

    The copy survives executor loss. It also gives Spark accurate size statistics for choosing between
    a broadcast join and a shuffle join.
    """
    spark = rows.sparkSession
    path = files.new_work_folder(spark, name)
    write_parquet(rows, path)
    return spark.read.schema(rows.schema).parquet(path)
