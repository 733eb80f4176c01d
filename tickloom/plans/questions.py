"""Declarative ad hoc queries on the metric views, which a CLI or BI tool can construct."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tickloom.clock import to_utc
from tickloom.metrics.accuracy import ACCURACY
from tickloom.metrics.fields import Format, Formula
from tickloom.metrics.forecast import FORECAST, FORECAST_RUNS, build_forecast_runs_view
from tickloom.metrics.intraday import INTRADAY
from tickloom.metrics.timeline import TIMELINE
from tickloom.metrics.view import MetricView, TimeBounds
from tickloom.plans.lake import Lake

# Each factory builds a view from the lake, the as-of time and an optional lower time bound.
VIEW_FACTORIES: dict[str, Callable[[Lake, datetime, datetime | None], MetricView]] = {
    "intraday": lambda lake, as_of, since: lake.intraday(since),
    "forecast": lambda lake, as_of, since: lake.forecast(),
    "forecast_runs": lambda lake, as_of, since: build_forecast_runs_view(
        lake.forecasts()
    ),
    "timeline": lambda lake, as_of, since: lake.timeline(as_of),
    "accuracy": lambda lake, as_of, since: lake.accuracy(),
}
_VIEW_DEFINITIONS = {
    view.name: view for view in (INTRADAY, FORECAST, FORECAST_RUNS, TIMELINE, ACCURACY)
}


@dataclass(frozen=True)
class Question:
    """A query against the metric view named `view`.

    Specify either `measures`, or `aggregates` to roll up measures computed at the finer dimensions in `over`, as
    `MetricView.rollup` does. `define` adds measures for this query, as SQL aggregates over the source rows
    that may reference other measures in braces.

    `since`, the time dimension bounds in `between`, and the SQL predicate `where` filter source rows; the first two
    also prune the scan. `having` filters result rows. Append ":desc" to a name in `order_by` to sort in
    descending order.
    """

    view: str
    dimensions: Sequence[str] = ()
    measures: Sequence[str] = ()
    since: datetime | None = None
    where: str | None = None
    over: Sequence[str] = ()
    aggregates: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    having: str | None = None
    order_by: Sequence[str] = ()
    between: TimeBounds = field(default_factory=dict)
    define: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.view not in VIEW_FACTORIES:
            raise ValueError(
                f"there is no view {self.view!r}; there are {', '.join(VIEW_FACTORIES)}"
            )
        if self.measures and self.aggregates:
            raise ValueError("give either measures or aggregates of measures, not both")
        if bool(self.over) != bool(self.aggregates):
            raise ValueError(
                "a second aggregation needs both its aggregates and the dimensions to fold"
            )
        if conflicts := self.define.keys() & {
            measure.name for measure in _VIEW_DEFINITIONS[self.view].measures
        }:
            raise ValueError(
                f"the {self.view} view defines {', '.join(sorted(conflicts))} already"
            )


def run_metric_query(query: Question, lake: Lake, as_of: datetime) -> DataFrame:
    """Run `query` against the lake's tables and return the result."""
    definition = _VIEW_DEFINITIONS[query.view]
    start, stop = definition.source_span(query.between)
    start = max(
        (to_utc(bound) for bound in (start, query.since) if bound), default=None
    )
    custom_measures = (
        Formula(name, name, sql, (), Format.NUMBER, sql)
        for name, sql in query.define.items()
    )
    # Push only the lower bound below deduplication: a later version can move a trade past the upper bound.
    df = VIEW_FACTORIES[query.view](lake, as_of, start).rows
    view = replace(definition, measures=(*definition.measures, *custom_measures)).over(
        df
    )
    view = view.since(start) if start else view
    view = view.before(stop) if stop else view
    if query.aggregates:
        df = view.rollup(
            query.dimensions, query.over, query.aggregates, where=query.where
        )
    else:
        df = view.query(query.dimensions, query.measures, where=query.where)
    if query.having:
        df = df.filter(query.having)
    sort_columns = [
        desc(name.removesuffix(":desc")) if name.endswith(":desc") else name
        for name in query.order_by
    ]
    return df.orderBy(*sort_columns) if sort_columns else df
