"""Combine counts from multiple tables by key."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit


def combine_counts(
    keys: Sequence[str], *count_specs: tuple[DataFrame, Mapping[str, Column]]
) -> DataFrame:
    """Return one row per key found in any table, with each table's named counts, or 0 if it lacks the key.

    Equivalent to a full outer join of the per-table counts, but uses one shuffle regardless of the number of tables.
    """
    count_dfs = (
        df.groupBy(*keys).agg(*(count.alias(name) for name, count in counts.items()))
        for df, counts in count_specs
    )
    unioned_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), count_dfs
    )
    count_columns = (name for _, counts in count_specs for name in counts)
    return unioned_df.groupBy(*keys).agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in count_columns)
    )
