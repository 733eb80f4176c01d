"""Metric views: a semantic layer for querying source rows by named dimensions and measures."""

import math
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import reduce
from operator import attrgetter

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    expr,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
)

from tickloom.clock import MINUTE, ceil_to, floor_to, to_utc
from tickloom.functions.epoch import timestamp_literal, period_index
from tickloom.metrics.fields import Aggregate, Dimension, Field, Format, Measure
from tickloom.operators.windows import with_trailing_window

# Maps time dimension names to inclusive (lower, upper) bounds; None means unbounded.
TimeBounds = Mapping[str, tuple[datetime | None, datetime | None]]

_MEASURE_REF_PATTERN = re.compile(r"\{([A-Za-z_]\w*)\}")


@dataclass(frozen=True)
class Source:
    """A view input: the SQL expressions in `columns`, selected from the rows of `table` that match `filter`."""

    table: str
    columns: tuple[str, ...]
    filter: str = "true"

    def rows(self, df: DataFrame) -> DataFrame:
        return df.filter(self.filter).selectExpr(*self.columns)

    def statement(self, relation: str) -> str:
        return f"SELECT {', '.join(self.columns)} FROM {relation} WHERE {self.filter}"


@dataclass(frozen=True)
class ViewDefinition:
    """A view's dimensions and measures, not bound to any data. `time_column` is the source timestamp column."""

    name: str
    comment: str
    time_column: str
    dimensions: tuple[Dimension, ...]
    measures: tuple[Measure, ...]
    sources: tuple[Source, ...] = ()

    def over(self, df: DataFrame) -> "MetricView":
        return MetricView(self, df)

    def from_tables(self, **tables: DataFrame) -> "MetricView":
        """Build the view over the union of its sources, read from `tables`."""
        return self.over(
            reduce(
                DataFrame.union,
                (source.rows(tables[source.table]) for source in self.sources),
            )
        )

    def dimension(self, field: str | Dimension) -> Dimension:
        return self._find(field, self.dimensions, "dimension")

    def measure(self, field: str | Measure) -> Measure:
        return self._find(field, self.measures, "measure")

    def expression(
        self,
        field: str | Measure,
        render_agg: Callable[[Aggregate], str] = attrgetter("sql"),
    ) -> str:
        """Return a measure's SQL with all measure references expanded, rendering aggregates with `render_agg`."""
        measure = self.measure(field)
        if isinstance(measure, Aggregate):
            return render_agg(measure)
        return _MEASURE_REF_PATTERN.sub(
            lambda match: f"({self.expression(match[1], render_agg)})", measure.sql
        )

    def parts(self, field: str | Measure) -> list[Aggregate]:
        """Return the base aggregates that a measure depends on."""
        measure = self.measure(field)
        if isinstance(measure, Aggregate):
            return [measure]
        return [
            agg
            for name in _MEASURE_REF_PATTERN.findall(measure.sql)
            for agg in self.parts(name)
        ]

    def source_span(
        self, bounds: TimeBounds
    ) -> tuple[datetime | None, datetime | None]:
        """Convert dimension `bounds` to a [start, stop) range on the source time column.

        Spark cannot push down a predicate on a floored timestamp, so only this form is applied at the scan.
        """
        starts, stops = [], []
        for name, (lower, upper) in bounds.items():
            resolution = self.dimension(name).resolution
            if resolution is None:
                raise ValueError(f"{name} is not a dimension of the view's time")
            starts += [ceil_to(lower, resolution)] if lower else []
            stops += [floor_to(upper, resolution) + resolution] if upper else []
        return max(starts, default=None), min(stops, default=None)

    def _find(
        self, field: str | Field, candidates: Sequence[Field], kind: str
    ) -> Field:
        if isinstance(field, Field):
            return field
        for candidate in candidates:
            if candidate.name == field:
                return candidate
        names = ", ".join(candidate.name for candidate in candidates)
        raise ValueError(
            f"the {self.name} view has no {kind} {field!r}; it has {names}"
        )


@dataclass(frozen=True)
class MetricView:
    """A view definition bound to its source DataFrame.

    Measures are always evaluated from source rows at the requested grain, so a ratio is never an average
    of ratios. Field arguments accept either a name or a custom field object.
    """

    definition: ViewDefinition
    rows: DataFrame

    def dimension(self, field: str | Dimension) -> Dimension:
        return self.definition.dimension(field)

    def measure(self, field: str | Measure) -> Measure:
        return self.definition.measure(field)

    def width_of(self, grain: str | Dimension) -> timedelta:
        """Return the bucket width of a time dimension."""
        dimension = self.dimension(grain)
        if dimension.width is None:
            raise ValueError(f"{dimension.name} is not a bucket of time")
        return dimension.width

    def since(self, start: datetime) -> "MetricView":
        """Return a view filtered to source rows with a timestamp at or after `start`."""
        return replace(
            self,
            rows=self.rows.filter(
                col(self.definition.time_column) >= timestamp_literal(start)
            ),
        )

    def before(self, stop: datetime) -> "MetricView":
        """Return a view filtered to source rows with a timestamp before `stop`."""
        df = self.rows.filter(
            col(self.definition.time_column) < timestamp_literal(stop)
        )
        # The source may be partitioned by a date column, so filter on those too to enable partition pruning.
        for dim in self.definition.dimensions:
            if dim.format is Format.DATE and dim.name in df.columns:
                df = df.filter(
                    col(dim.name) <= to_utc(stop - timedelta.resolution).date()
                )
        return replace(self, rows=df)

    def with_dimensions(self) -> DataFrame:
        """Return the source rows with a column for every dimension, leaving existing columns unchanged."""
        existing_columns = self.rows.columns
        missing_dims = [
            dim
            for dim in self.definition.dimensions
            if dim.name not in existing_columns
        ]
        return self.rows.select("*", *self._dimension_columns(missing_dims))

    def query(
        self,
        dimensions: Sequence[str | Dimension] = (),
        measures: Sequence[str | Measure] = (),
        *,
        where: Column | str | None = None,
        having: Column | str | None = None,
        order_by: Sequence[Column | str] = (),
    ) -> DataFrame:
        """Evaluate `measures` grouped by `dimensions`, returning a single row if there are no dimensions.

        `where` filters source rows and may reference any dimension. `having` and `order_by` apply to the output
        columns.
        """
        if not dimensions and not measures:
            raise ValueError("ask for at least one dimension or measure")
        df = self.rows if where is None else self.with_dimensions().filter(where)
        group_keys = self._dimension_columns(dimensions)
        if measures:
            result = df.groupBy(*group_keys).agg(*self._measure_columns(measures))
        else:
            result = df.select(*group_keys).distinct()
        if having is not None:
            result = result.filter(having)
        return result.orderBy(*order_by) if order_by else result

    def series(
        self, grain: str | Dimension, measures: Sequence[str | Measure]
    ) -> DataFrame:
        """Return one row per symbol and `grain` bucket, with the bucket start as `bucket_ts`."""
        return self.query(
            ["symbol", self.dimension(grain).named("bucket_ts")], measures
        )

    def rollup(
        self,
        dimensions: Sequence[str | Dimension],
        inner_dimensions: Sequence[str | Dimension],
        aggregates: Mapping[str, tuple[str, str]],
        *,
        where: Column | str | None = None,
    ) -> DataFrame:
        """Re-aggregate measures to a coarser grain, such as the mean hourly range per session.

        Measures are evaluated per `dimensions` and `inner_dimensions`, then aggregated by `dimensions` alone.
        `aggregates` maps each output column to a (SQL aggregate function name, measure name) pair.
        """
        measures = list(dict.fromkeys(measure for _, measure in aggregates.values()))
        inner_result = self.query(
            [*dimensions, *inner_dimensions], measures, where=where
        )
        return inner_result.groupBy(
            *(self.dimension(dim).name for dim in dimensions)
        ).agg(
            *(
                call_function(function, measure).alias(name)
                for name, (function, measure) in aggregates.items()
            )
        )

    def at_grains(
        self,
        grain_minutes: Sequence[int],
        dimensions: Sequence[str | Dimension],
        measures: Sequence[str | Measure],
    ) -> DataFrame:
        """Evaluate measures at several grains, with one row per `grain_minutes`, `dimensions` and `bucket_ts`.

        Rows are shuffled once, by a time block that is a multiple of every grain, and only then exploded
        per grain. This suits bars and forecast points, where the row count per block is bounded.
        """
        time_column = self.definition.time_column
        dims = [self.dimension(dim) for dim in dimensions]
        dim_names = [dim.name for dim in dims]
        epoch_seconds = unix_seconds(time_column)
        width_seconds = col("grain_minutes") * 60
        return (
            self.rows.withColumns({dim.name: dim.column for dim in dims})
            .withColumn(
                "_block", period_index(time_column, math.lcm(*grain_minutes) * MINUTE)
            )
            .repartition(*dim_names, "_block")
            .withColumn("grain_minutes", explode(lit(sorted(set(grain_minutes)))))
            .withColumn(
                "bucket_ts",
                timestamp_seconds(epoch_seconds - pmod(epoch_seconds, width_seconds)),
            )
            .groupBy("grain_minutes", *dim_names, "bucket_ts", "_block")
            .agg(*self._measure_columns(measures))
            .drop("_block")
        )

    def trailing(
        self, grain: str | Dimension, span: timedelta, measures: Sequence[str | Measure]
    ) -> DataFrame:
        """Like `series`, but evaluate each row over a time-based rolling window of `span` ending with its bucket."""
        if span < self.width_of(grain):
            raise ValueError(f"a span of {span} is shorter than one bucket")
        resolved_measures = [self.measure(measure) for measure in measures]
        base_aggs = {
            agg.name: agg
            for measure in resolved_measures
            for agg in self.definition.parts(measure)
        }
        if non_mergeable := [
            name for name, agg in base_aggs.items() if agg.across is None
        ]:
            raise ValueError(
                f"cannot combine {', '.join(non_mergeable)} across buckets"
            )

        def merge_aggs(window: WindowSpec) -> dict[str, Column]:
            bucket_ts = col("bucket_ts")
            return {
                name: agg.across(col(name), bucket_ts).over(window)
                for name, agg in base_aggs.items()
            }

        buckets = self.series(grain, list(base_aggs.values()))
        windowed = with_trailing_window(
            buckets, ["symbol"], "bucket_ts", span - self.width_of(grain), merge_aggs
        )
        columns = self._measure_columns(resolved_measures, attrgetter("name"))
        return windowed.select("symbol", "bucket_ts", *columns)

    def _dimension_columns(self, dimensions: Sequence[str | Dimension]) -> list[Column]:
        return [
            _alias_with_metadata(dim.column, dim)
            for dim in map(self.dimension, dimensions)
        ]

    def _measure_columns(
        self,
        measures: Sequence[str | Measure],
        render_agg: Callable[[Aggregate], str] = attrgetter("sql"),
    ) -> list[Column]:
        resolved_measures = map(self.measure, measures)
        return [
            _alias_with_metadata(expr(self.definition.expression(m, render_agg)), m)
            for m in resolved_measures
        ]


def _alias_with_metadata(column: Column, field: Field) -> Column:
    return column.alias(field.name, metadata=field.metadata)
