"""The materialized silver table: one valid row per trade, updated incrementally by each load."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, xxhash64

from tickloom.operators.changes import (
    TRADE_CHANGE_TYPES,
    compute_initial_changes,
    filter_newer_versions,
    compute_trade_changes,
)
from tickloom.operators.lookup import (
    Bitmap,
    build_bitmap,
    filter_by_hashes,
    split_by_hashes,
)
from tickloom.operators.quality import Action, Rule
from tickloom.operators.trades import (
    TRADE_RULES,
    TRADE_TYPES,
    validate_latest_versions,
    compute_quality_counts,
)
from tickloom.operators.versions import settle_repeats
from tickloom.sources import files
from tickloom.sources.inputs import BRONZE_TRADES
from tickloom.sources.sinks import (
    AppendSink,
    Layout,
    Load,
    MergeSink,
    BatchOrigin,
    CheckpointMismatchError,
)
from tickloom.sources.table import Table, cached, materialize, spooled
from tickloom.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    get_checkpoint_path,
    has_committed_batch,
    run_batches,
)

SILVER_TRADES = Table(
    "silver_trades",
    {
        **TRADE_TYPES,
        "silver_processed_at": "timestamp",
        "taker_side": "string",
        "is_valid": "boolean",
    },
)
SILVER_CHANGES = Table("silver_changes", TRADE_CHANGE_TYPES)
QUALITY_LOG = Table(
    "quality_log",
    {
        "rule_name": "string",
        "rule_action": "string",
        "passed": "bigint",
        "failed": "bigint",
    },
)
# Maps each id hash to every segment it was written to. A stale entry only costs a merge one extra segment read.
ID_INDEX = Table("trade_ids", {"id_hash": "bigint", "folder": "string"})

_LAYOUT = Layout.by_date("trade_date", "trade_ts", "trade_id", segmented=True)


class SilverTable:
    """The silver table in a folder, with its change feed and per-load data quality counts.

    A voided trade is kept as a tombstone with `is_valid` false, so a late-arriving older version cannot restore it.
    The table is the only deduplication state, so there is no lateness limit. A full rebuild writes no folder to the
    change feed; consumers that reach such a load must restart from a snapshot of the table.

    A merge reads the narrow id index and the segments that contain incoming ids. It appends its own rows, and
    rewrites only the segments that contain superseded rows. Ids missing from the index skip version comparison.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Sequence[Rule] = TRADE_RULES
    ) -> None:
        self.rules = rules
        self.table = MergeSink(spark, SILVER_TRADES, folder, _LAYOUT)
        self.changes = AppendSink(spark, SILVER_CHANGES, SILVER_CHANGES.path_in(folder))
        self.quality_log = AppendSink(spark, QUALITY_LOG, QUALITY_LOG.path_in(folder))
        self._index = AppendSink(
            spark, ID_INDEX, files.join(self.table.path, "_index", ID_INDEX.name)
        )
        self._conditions = sorted(
            rule.condition for rule in rules if rule.action is Action.DROP
        )

    def trades(
        self, since: datetime | None = None, folders: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the valid trades, optionally filtered by start time or partition folders."""
        return (
            self.table.read(since, folders).filter("is_valid").selectExpr(*TRADE_TYPES)
        )

    def rebuild(self, bronze: DataFrame, origin: BatchOrigin | None = None) -> None:
        """Rebuild the table from `bronze`, replacing all existing rows."""
        if self.table.has_applied(origin):
            return
        # Continue numbering from the highest load number still recorded in any sink.
        last_loads = (
            self.table.resume(),
            *(log.last_load() for log in (self.quality_log, self.changes, self._index)),
        )
        load_no = max(
            (last_load + 1 for last_load in last_loads if last_load is not None),
            default=0,
        )
        with self.table.load(origin, load_no, rules=self._conditions) as load:
            load.replace_all(self._versions(bronze), reread=True)
            new_rows = load.new_rows()
            self._add_to_index(load, new_rows)
            load.log(
                self.quality_log, compute_quality_counts(bronze, new_rows, self.rules)
            )

    def merge(self, bronze: DataFrame, origin: BatchOrigin | None = None) -> None:
        """Upsert bronze rows as the next load, unless the last load came from `origin`. Replayed rows are no-ops."""
        if self.table.has_applied(origin):
            return
        if not self.table.exists():
            self.rebuild(bronze, origin)
            return
        if self.table.last_record().notes["rules"] != self._conditions:
            raise ValueError(
                f"{self.table.path} was built under other rules; run a full refresh to change them"
            )
        with self.table.load(origin, rules=self._conditions) as load, cached(
            self._versions(bronze)
        ) as versions:
            load.log(
                self.quality_log, compute_quality_counts(bronze, versions, self.rules)
            )
            incoming = versions.filter("trade_id IS NOT NULL")
            entries = filter_by_hashes(
                self._index.read(),
                incoming.select(xxhash64("trade_id").alias("id_hash")),
            )
            known_ids = build_bitmap(entries.select("id_hash"))
            matched, inserts = split_by_hashes(
                incoming, xxhash64("trade_id"), known_ids
            )
            updates = materialize(
                filter_newer_versions(
                    matched, self._stored_versions(entries, known_ids)
                ),
                "winners",
            )
            upserts = updates.unionByName(inserts, allowMissingColumns=True)
            load.log(
                self.changes,
                compute_trade_changes(updates).union(compute_initial_changes(inserts)),
            )
            load.remove(updates.filter("folder IS NOT NULL"), ["trade_id"])
            load.add(upserts, reread=True)
            self._add_to_index(load, load.new_rows())

    def _versions(self, bronze: DataFrame) -> DataFrame:
        versions = validate_latest_versions(bronze, self.rules, settle_repeats)
        return versions.withColumn("silver_processed_at", current_timestamp())

    def _add_to_index(self, load: Load, new_rows: DataFrame) -> None:
        entries = new_rows.select(
            xxhash64("trade_id").alias("id_hash"), _LAYOUT.folder.alias("folder")
        )
        load.log(self._index, entries)

    def _stored_versions(self, entries: DataFrame, known_ids: Bitmap) -> DataFrame:
        """Read rows for `known_ids`, with their `folder`, from segments in `entries`. May include false positives."""
        segments = [row.folder for row in entries.select("folder").distinct().collect()]
        existing = self.table.read_placed(folders=segments).withColumn(
            "folder", _LAYOUT.folder
        )
        return split_by_hashes(existing, xxhash64("trade_id"), known_ids)[0]


def refresh_silver(
    spark: SparkSession,
    bronze_path: str,
    target: str,
    pace: Pace = AVAILABLE_NOW,
    rules: Sequence[Rule] = TRADE_RULES,
    full: bool = False,
) -> SilverTable:
    """Merge the bronze rows added since the last refresh into the silver table in `target`.

    With `full`, all of bronze is reprocessed under a new checkpoint, and the first batch overwrites the table. If that
    fails midway, the next refresh completes it, whether full or incremental.
    """
    silver = SilverTable(spark, target, rules)
    checkpoint_root = get_checkpoint_path(target, SILVER_TRADES.name)
    full_refresh_count = (
        max(
            map(int, filter(str.isdigit, files.list_dir(spark, checkpoint_root))),
            default=0,
        )
        + full
    )
    checkpoint = files.join(checkpoint_root, str(full_refresh_count))
    last_load = silver.table.resume()
    if last_load is None and has_committed_batch(spark, checkpoint):
        raise CheckpointMismatchError(
            f"{silver.table.path} or the record of its loads is lost; run a full refresh"
        )

    def process_batch(batch: DataFrame, origin: BatchOrigin) -> None:
        should_rebuild = full_refresh_count and origin.batch_no == 0
        # Spark does not prune columns in a micro-batch, so each pass over it would read and decode its files in full.
        with spooled(batch) as df:
            (silver.rebuild if should_rebuild else silver.merge)(df, origin)

    bronze = BRONZE_TRADES.read_stream(spark, bronze_path, pace.batch_files)
    run_batches(bronze, process_batch, checkpoint, pace)
    # A bronze table with no files produces no micro-batch.
    if full and silver.table.resume() == last_load:
        silver.rebuild(BRONZE_TRADES.read(spark))
    return silver
