"""Helpers for building small test tables."""

import uuid
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickloom.clock import to_millis
from tickloom.operators.bars import build_bars
from tickloom.operators.trades import clean_trades
from tickloom.sources.inputs import BRONZE_TRADES
from tickloom.sources.table import Table

START_TIME = datetime(2024, 1, 1)
MINUTES, HOURS, DAYS = 60, 3600, 86400

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "decimal(18,8)": pa.decimal128(18, 8),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def time_at(seconds: float) -> datetime:
    """Return the UTC time `seconds` after `START_TIME`."""
    return START_TIME + timedelta(seconds=seconds)


def make_bronze_row(
    trade_id: str | None,
    offset_seconds: float,
    price: float | None = 100.0,
    lag_ms: int = 50,
    **overrides: object,
) -> dict:
    """Build a bronze row for a trade `offset_seconds` after `START_TIME`. The defaults produce a valid row."""
    trade_time = to_millis(time_at(offset_seconds))
    return {
        "trade_id": trade_id,
        "symbol": "AAA",
        "price": price,
        "quantity": 1.0,
        "taker_side": "Buy",
        "trade_time": trade_time,
        "cross_sequence": 0,
        "is_block_trade": False,
        "ingested_at": trade_time + lag_ms,
        **overrides,
    }


def _create_arrow_table(table: Table, rows: Iterable[dict | tuple]) -> pa.Table:
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type]) for column, data_type in table.types.items()
    )
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(
    spark: SparkSession, table: Table, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(_create_arrow_table(table, rows))


def append_rows(data_dir: str, table: Table, rows: Iterable[dict | tuple]) -> str:
    """Append `rows` to the table under `data_dir` as a new Parquet file, and return the table's path."""
    path = Path(table.path_in(data_dir))
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _create_arrow_table(table, rows), path / f"{uuid.uuid4().hex}.parquet"
    )
    return str(path)


def create_trades_df(spark: SparkSession, bronze_rows: Iterable[dict]) -> DataFrame:
    return clean_trades(create_df(spark, BRONZE_TRADES, bronze_rows))


def create_bars_df(spark: SparkSession, bronze_rows: Iterable[dict]) -> DataFrame:
    return build_bars(create_trades_df(spark, bronze_rows))


def list_data_files(path: str) -> set[str]:
    """Return a partitioned table's data file paths, relative to the table root."""
    return {str(file.relative_to(path)) for file in Path(path).glob("*=*/**/*.parquet")}
