"""Named queries. Each takes a session and a data folder, and returns a DataFrame.

Queries that write tables accept a `target` folder, which defaults to a new subfolder of the shared working directory.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tickloom.queries import (
    alerts,
    audits,
    dashboard,
    feed,
    forecasts,
    layers,
    market,
    measures,
    models,
    seasonality,
    venues,
)

_MODULES = (
    feed,
    layers,
    audits,
    dashboard,
    measures,
    market,
    seasonality,
    forecasts,
    models,
    alerts,
    venues,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries (the public functions defined in this package's modules), keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
