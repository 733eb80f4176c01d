"""Salted joins against a lookup table of any size, for skewed join keys.

Spark's built-in skew join handling is disabled for streaming, and skipped when the next step reuses the join's
partitioning. This module hashes keys into a fixed number of buckets, spreads the rows of each skewed bucket across
several salt values, and replicates that bucket's lookup rows once per salt.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    xxhash64,
)

from tickloom.functions.names import make_unique_name

NUM_BUCKETS = 4096

_MIN_ROWS_PER_SALT = 128


def compute_salt_counts(
    df: DataFrame,
    join_keys: Sequence[str],
    weight_column: str | None = None,
    num_buckets: int = NUM_BUCKETS,
) -> Column:
    """Return an expression for the number of salts per join key. Rows are weighted by `weight_column`, if given.

    Each salt targets twice the row count of an average bucket. A key with a third of the rows therefore gets
    `num_buckets` / 6 salts, and replication grows a lookup table with many keys by at most 50%. Only one count
    per bucket is collected to the driver, regardless of key cardinality.
    """
    bucket = pmod(xxhash64(*join_keys), lit(num_buckets)).cast("int")
    bucket_sizes = dict(
        df.groupBy(bucket).agg(F.sum(weight_column or lit(1))).collect()
    )
    rows_per_salt = max(
        _MIN_ROWS_PER_SALT, 2 * sum(bucket_sizes.values()) / num_buckets
    )
    skewed_entries = (
        f"{bucket_id}, {math.ceil(size / rows_per_salt)}"
        for bucket_id, size in bucket_sizes.items()
        if size > rows_per_salt
    )
    salt_counts = expr(f"map({', '.join(skewed_entries)})").cast("map<int, int>")
    return coalesce(try_element_at(salt_counts, bucket), lit(1))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    lanes: Column | None = None,
) -> DataFrame:
    """Return the equivalent of `df.join(lookup_df, join_keys, how)`, salting hot keys to spread them across tasks.

    `how` must be inner, left, semi or anti, and the join keys must have the same types on both sides. `lanes` is
    the salt count per key from `compute_salt_counts`. If omitted, it is computed in an extra pass over the keys
    of `df`. It affects only performance.

    The salt is derived from the row's input partition id. This spreads even exact duplicates, and a retried task
    assigns the same salts.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a {how} join cannot be salted")
    if df.select(*join_keys).dtypes != lookup_df.select(*join_keys).dtypes:
        raise TypeError(
            f"the types of {', '.join(join_keys)} differ between the two sides"
        )
    lanes = compute_salt_counts(df, join_keys) if lanes is None else lanes
    salt_column = make_unique_name(df.columns + lookup_df.columns, "lane")
    salted_df = df.withColumn(salt_column, spark_partition_id() % lanes)
    replicated_df = lookup_df.withColumn(
        salt_column, explode(sequence(lit(0), lanes - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, salt_column], how).drop(
        salt_column
    )
