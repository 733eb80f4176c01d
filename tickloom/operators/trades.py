"""Transform bronze rows into silver trades: deduplicate to the latest version, apply the schema and validate."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, upper

from tickloom.clock import to_millis
from tickloom.functions.epoch import from_millis, is_valid_epoch_millis
from tickloom.operators.quality import (
    Action,
    Rule,
    get_rejected_rows,
    get_valid_rows,
    passes_rules,
    count_rule_results,
)
from tickloom.operators.versions import VersionSelector, greatest_per_key
from tickloom.sources.inputs import BRONZE_TRADES

# Schema of a clean trade.
TRADE_TYPES = {
    "trade_id": "string",
    "symbol": "string",
    "price": "double",
    "quantity": "double",
    "notional_usd": "double",
    "side": "string",
    "trade_time_ms": "bigint",
    "trade_ts": "timestamp",
    "ingested_at_ms": "bigint",
    "ingested_ts": "timestamp",
    "cross_sequence": "bigint",
    "is_block_trade": "boolean",
}

# Sort order for bronze rows with the same trade id. The greatest row is the latest version.
VERSION_ORDER = (
    "trade_time",
    "ingested_at",
    "cross_sequence",
    "price",
    "quantity",
    "taker_side",
    "symbol",
    "is_block_trade",
)

# Trade execution order, as SQL. Fills of the same order share a time and sequence, so the id breaks ties.
EXECUTION_ORDER = "trade_time_ms, cross_sequence, trade_id"

# Maps bronze column names to their names in typed rows.
_COLUMN_RENAMES = {"trade_time": "trade_time_ms", "ingested_at": "ingested_at_ms"}

# Data quality rules for the silver table. The rule names appear in reports.
TRADE_RULES = (
    Rule("valid_price", "price > 0", Action.DROP),
    Rule("valid_quantity", "quantity > 0", Action.DROP),
    Rule("valid_side", "side IN ('BUY', 'SELL')", Action.DROP),
    Rule("not_null_trade_id", "trade_id IS NOT NULL", Action.DROP),
    Rule("event_before_or_eq_ingested", "trade_time_ms <= ingested_at_ms", Action.WARN),
)
# The same rules with `WARN` escalated to `DROP`.
STRICT_RULES = tuple(replace(rule, action=Action.DROP) for rule in TRADE_RULES)
# Applied to bronze rows before deduplication, since an out-of-range timestamp could outrank every valid one.
TIME_RULE = Rule(
    "representable_time",
    f"{is_valid_epoch_millis('trade_time')} AND {is_valid_epoch_millis('ingested_at')}",
    Action.DROP,
)


def version_rank() -> Column:
    """Return the `VERSION_ORDER` columns of a typed row as a comparable struct."""
    return struct(*(_COLUMN_RENAMES.get(column, column) for column in VERSION_ORDER))


def lag_ms() -> Column:
    """Return the ingestion lag in milliseconds, which can be negative due to clock skew."""
    return col("ingested_at_ms") - col("trade_time_ms")


def to_typed_trades(bronze_df: DataFrame) -> DataFrame:
    """Convert bronze rows to the trade schema, deriving the notional value, uppercase side and timestamps.

    `taker_side` is retained because it is used to rank versions. Supports streaming DataFrames.
    """
    derived_columns = {
        "notional_usd": col("price") * col("quantity"),
        "side": upper("taker_side"),
        "trade_ts": from_millis("trade_time"),
        "ingested_ts": from_millis("ingested_at"),
    }
    return (
        bronze_df.withColumns(derived_columns)
        .withColumnsRenamed(_COLUMN_RENAMES)
        .selectExpr(*TRADE_TYPES, "taker_side")
    )


def filter_valid_timestamps(bronze_df: DataFrame) -> DataFrame:
    """Return the bronze rows that pass `TIME_RULE`.

    Failing rows are counted in the quality log and returned by `get_quarantined_rows`.
    """
    return bronze_df.filter(TIME_RULE.condition)


def get_latest_versions(
    bronze_df: DataFrame, pick: VersionSelector = greatest_per_key
) -> DataFrame:
    """Return each trade's latest row with valid timestamps, whether or not it passes the other rules.

    All rows with a null id are treated as a single trade.
    """
    return pick(filter_valid_timestamps(bronze_df), ["trade_id"], VERSION_ORDER)


def validate_latest_versions(
    bronze_df: DataFrame,
    rules: Sequence[Rule] = TRADE_RULES,
    pick: VersionSelector = greatest_per_key,
) -> DataFrame:
    """Return each trade's latest version as a typed row, with `is_valid` set if it passes the `DROP` rules."""
    return to_typed_trades(get_latest_versions(bronze_df, pick)).withColumn(
        "is_valid", passes_rules(rules, Action.DROP)
    )


def get_valid_deliveries(bronze_df: DataFrame) -> DataFrame:
    """Return the typed rows that pass the `DROP` rules, without deduplicating. Supports streaming DataFrames."""
    return get_valid_rows(
        to_typed_trades(filter_valid_timestamps(bronze_df)), TRADE_RULES
    )


def clean_trades(
    bronze_df: DataFrame,
    since: datetime | None = None,
    pick: VersionSelector = greatest_per_key,
) -> DataFrame:
    """Return each trade's latest version, dropping the trade entirely if that version is invalid.

    `since` is an inclusive lower bound on trade time. Versions are ranked by trade time first, so a row
    before the bound can never outrank one after it, and the filter can be pushed down to the scan.
    """
    filtered_df = bronze_df.filter("trade_id IS NOT NULL")
    if since is not None:
        filtered_df = filtered_df.filter(col("trade_time") >= to_millis(since))
    return get_valid_rows(
        to_typed_trades(get_latest_versions(filtered_df, pick)), TRADE_RULES
    ).drop("taker_side")


def get_quarantined_rows(bronze_df: DataFrame) -> DataFrame:
    """Return invalid latest versions and all rows with a null id or invalid timestamp, with their failed rules."""
    has_id = col("trade_id").isNotNull()
    candidates_df = get_latest_versions(bronze_df.filter(has_id)).unionByName(
        filter_valid_timestamps(bronze_df).filter(~has_id)
    )
    bronze_exprs = (
        f"{_COLUMN_RENAMES.get(column, column)} AS {column}"
        for column in BRONZE_TRADES.columns
    )
    invalid_df = get_rejected_rows(
        to_typed_trades(candidates_df), TRADE_RULES
    ).selectExpr(*bronze_exprs, "failed_rules")
    return invalid_df.unionByName(get_rejected_rows(bronze_df, [TIME_RULE]))


def compute_quality_counts(
    bronze_df: DataFrame, versions_df: DataFrame, rules: Sequence[Rule] = TRADE_RULES
) -> DataFrame:
    """Return pass and fail counts for `rules` on `versions_df`, and for `TIME_RULE` on `bronze_df` if any row fails it."""
    return count_rule_results(versions_df, rules).union(
        count_rule_results(bronze_df, [TIME_RULE]).filter("failed > 0")
    )
