"""Publish the metric views under stable names, in a form that any Spark SQL session can use.

`metric_views/<name>.sql` creates the view `metrics_<name>`, which exposes the source rows with a column per dimension.
`metric_views/<name>.json` contains the same statements, the sources and filters, and each field's SQL expression and
description. Clients therefore do not need this package to run

    SELECT <dimensions>, <measure expression> FROM metrics_<name> GROUP BY ALL
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from tickloom.clock import SECOND, to_utc
from tickloom.metrics.fields import Aggregate, Dimension, Field, Format
from tickloom.metrics.forecast import (
    FORECAST,
    MINUTES_AFTER_ISSUE,
    day_ahead_horizon_minutes,
)
from tickloom.metrics.intraday import INTRADAY
from tickloom.metrics.timeline import HISTORY_SPAN, TIMELINE
from tickloom.metrics.view import MetricView, ViewDefinition
from tickloom.plans.gold import MINUTE_BARS, BarsTable
from tickloom.plans.lake import Lake
from tickloom.session import defaults_applied, get_local_mode_options
from tickloom.sources import files
from tickloom.sources.table import Table

# The measure that gives each published view's most recent price.
_LAST_PRICE_MEASURES = {
    "intraday": "close_price",
    "forecast": "forecast_last",
    "timeline": "price_last",
}
_DATED_BARS = MINUTE_BARS.with_columns(trade_date="date")
# Dimensions that already exist as source columns.
_SOURCE_DIMENSIONS = ("symbol", "trade_date", "ts", "data_kind")


class _ViewInput(NamedTuple):
    """The relation that a view source selects from, and the DDL statement that declares its underlying table."""

    relation: str
    declaration: str


def publish_views(lake: Lake, target: str, as_of: datetime) -> list[MetricView]:
    """Publish the lake's intraday, forecast and timeline views in `target`, replacing earlier ones, and return them.

    If the lake has no bars table, a snapshot of the bars is written next to the view definitions.
    """
    spark = lake.spark
    folder = files.join(target, "metric_views")
    inputs = _build_view_inputs(lake, folder, as_of)
    for definition in (INTRADAY, FORECAST, TIMELINE):
        entry = _build_catalog_entry(definition, inputs) | {
            "as_of": to_utc(as_of).isoformat()
        }
        files.write_json(spark, files.join(folder, f"{definition.name}.json"), entry)
        script = "".join(f"{statement};\n" for statement in entry["statements"])
        files.write_text(spark, files.join(folder, f"{definition.name}.sql"), script)
    return [load_published_view(spark, target, name) for name in _LAST_PRICE_MEASURES]


def load_published_view(spark: SparkSession, target: str, name: str) -> MetricView:
    """Load the view last published as `name` in `target` by any session, using only its saved definition."""
    entry = files.read_json(spark, files.join(target, "metric_views", f"{name}.json"))
    with defaults_applied(spark, get_local_mode_options(spark)):
        for statement in entry["statements"]:
            spark.sql(statement)

    def parse_field_args(name: str, field: dict) -> tuple:
        metadata = (
            field["display_name"],
            field["comment"],
            tuple(field["synonyms"]),
            Format(field["format"]),
        )
        return name, *metadata, field["expression"]

    dimensions = tuple(
        Dimension(
            *parse_field_args(name, field),
            width=field["seconds"] and field["seconds"] * SECOND,
        )
        for name, field in entry["dimensions"].items()
    )
    measures = tuple(
        Aggregate(*parse_field_args(*item)) for item in entry["measures"].items()
    )
    definition = ViewDefinition(
        name, entry["comment"], entry["time_column"], dimensions, measures
    )
    return definition.over(spark.table(entry["sql_name"]))


def smoke_test(views: Sequence[MetricView]) -> DataFrame:
    """Return the source row count, time range and last price for each view and symbol."""

    def summarize_view(view: MetricView) -> DataFrame:
        name = view.definition.name
        time_column = view.definition.time_column
        return view.rows.groupBy(lit(name).alias("view_name"), "symbol").agg(
            count("*").alias("source_rows"),
            F.min(time_column).alias("first_ts"),
            F.max(time_column).alias("last_ts"),
            expr(view.definition.expression(_LAST_PRICE_MEASURES[name])).alias(
                "last_price"
            ),
        )

    return reduce(DataFrame.unionByName, map(summarize_view, views))


def evaluate_measures(views: Sequence[MetricView]) -> DataFrame:
    """Evaluate every measure per view and symbol over all source rows, as a `number_value` or `text_value`."""

    def build_struct_sql(measure: Field) -> str:
        number, text = (
            ("NULL", measure.name)
            if measure.format is Format.TEXT
            else (measure.name, "NULL")
        )
        return f"struct('{measure.name}' AS measure, double({number}) AS number_value, string({text}) AS text_value)"

    def unpivot_measures(view: MetricView) -> DataFrame:
        name = view.definition.name
        measures = view.definition.measures
        unpivot_sql = f"inline(array({', '.join(map(build_struct_sql, measures))}))"
        return view.query(["symbol"], measures).selectExpr(
            f"'{name}' AS view_name", "symbol", unpivot_sql
        )

    return reduce(DataFrame.unionByName, map(unpivot_measures, views))


def _build_view_inputs(
    lake: Lake, folder: str, as_of: datetime
) -> dict[str, _ViewInput]:
    def build_view_ddl(name: str, table: Table, location: str) -> str:
        path = (
            files.qualify_path(lake.spark, table.path_in(location))
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        return f"CREATE OR REPLACE TEMPORARY VIEW {name} ({table.schema})\nUSING parquet OPTIONS (path '{path}')"

    has_bars = BarsTable(lake.spark, lake.folder).table.exists()
    if not has_bars:
        _DATED_BARS.replace(
            lake.bars().withColumn(
                "trade_date", INTRADAY.dimension("trade_date").column
            ),
            folder,
        )
    bars_ddl = build_view_ddl(
        "metrics_bars", _DATED_BARS, lake.folder if has_bars else folder
    )
    runs_ddl = build_view_ddl("metrics_runs", lake.forecast_table(), lake.folder)
    run_end = "(SELECT max(struct(issued_at, ds)).ds FROM metrics_runs)"
    horizon_sql = (
        MINUTES_AFTER_ISSUE
        if lake.uses_own_forecast()
        else day_ahead_horizon_minutes(run_end)
    )
    is_current = "issued_at = (SELECT max(issued_at) FROM metrics_runs)"
    is_recent = (
        f"window_start >= TIMESTAMP '{to_utc(as_of - HISTORY_SPAN).isoformat()}'"
    )
    return {
        "bars": _ViewInput("metrics_bars", bars_ddl),
        "recent_bars": _ViewInput(
            f"(SELECT * FROM metrics_bars WHERE {is_recent})", bars_ddl
        ),
        "run": _ViewInput(
            f"(SELECT *, {horizon_sql} AS minutes_ahead FROM metrics_runs WHERE {is_current})",
            runs_ddl,
        ),
    }


def _build_catalog_entry(
    definition: ViewDefinition, inputs: Mapping[str, _ViewInput]
) -> dict:
    sql_name = f"metrics_{definition.name}"
    sources = definition.sources
    union_sql = "\n  UNION ALL\n  ".join(
        source.statement(inputs[source.table].relation) for source in sources
    )
    derived = (
        f"{dim.sql} AS {dim.name}"
        for dim in definition.dimensions
        if dim.name not in _SOURCE_DIMENSIONS
    )
    columns = ",\n  ".join(["*", *derived])
    return {
        "sql_name": sql_name,
        "comment": definition.comment,
        "time_column": definition.time_column,
        "sources": [
            asdict(source) | {"table": inputs[source.table].relation}
            for source in sources
        ],
        "statements": [
            *(inputs[source.table].declaration for source in sources),
            f"CREATE OR REPLACE TEMPORARY VIEW {sql_name} AS\nSELECT {columns}\nFROM (\n  {union_sql}\n)",
        ],
        "dimensions": {
            dim.name: {
                "expression": dim.sql,
                "seconds": dim.width and dim.width // SECOND,
                **dim.metadata,
            }
            for dim in definition.dimensions
        },
        "measures": {
            measure.name: {
                "expression": definition.expression(measure),
                **measure.metadata,
            }
            for measure in definition.measures
        },
    }
