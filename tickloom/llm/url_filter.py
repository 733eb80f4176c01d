"""Allow or block pages by URL, using a few site-level rules first and then a blocklist of any size.

A Bloom filter of the blocklist's canonical URLs rules out most pages map-side. Only candidate matches are shuffled
for an exact hash join with the blocklist, which removes the false positives. The join is salted to spread the pages
of a hot URL across many tasks.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode_outer, lit, when

from tickloom.llm.bloom import BITS_PER_KEY, BROADCAST_BLOCKS, BlockedBloomFilter
from tickloom.llm.columns import make_temp_column_name
from tickloom.llm.urls import canonicalize_url, url_host, url_path
from tickloom.operators.salting import salted_join
from tickloom.sources.table import materialize

ALLOW, BLOCK = "allow", "block"


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on `host` (lowercase) or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages_df: DataFrame,
    blocklist_df: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_url: float = BITS_PER_KEY,
    broadcast_blocks: int = BROADCAST_BLOCKS,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `listed` and `verdict` to every page, overwriting columns with those names.

    `listed` is true if the page's `url` matches a blocklist `url` after canonicalization. `rule` is the matching rule
    with the longest name and determines the verdict; block rules win ties. If no rule matches, listed pages are
    blocked. A URL that is null or has no `://` gets an empty host and path and is allowed; such URLs are ignored in
    the blocklist. Duplicate pages get the same verdict, and duplicate blocklist entries have no effect.
    `bits_per_url` and `broadcast_blocks` only affect performance.
    """
    blocked_urls_df = materialize(
        blocklist_df.select(canonicalize_url(col("url")).alias("url"))
        .dropna()
        .distinct(),
        "listed_urls",
    )
    canonical_col, candidate_col, match_col = (
        make_temp_column_name(pages_df, name)
        for name in ("canonical", "possible", "match")
    )
    # Wrap the canonical URL in a generator so it is computed only once, regardless of downstream filters.
    keyed_df = pages_df.withColumn(
        canonical_col, explode_outer(array(canonicalize_url(col("url"))))
    )
    probed_df = BlockedBloomFilter.of(blocked_urls_df, bits_per_url).probe(
        keyed_df, canonical_col, candidate_col, broadcast_blocks
    )
    lookup_df = (
        blocked_urls_df.toDF(canonical_col)
        .withColumn(match_col, lit(True))
        .hint("shuffle_hash")
    )
    unmatched_df = probed_df.filter(~col(candidate_col)).withColumn(
        match_col, lit(False)
    )
    joined_df = salted_join(
        probed_df.filter(col(candidate_col)), lookup_df, [canonical_col], "left"
    )

    url_columns = {
        "host": url_host(col("url")),
        "path": url_path(col("url")),
        "listed": col(match_col).eqNullSafe(True),
    }
    parsed_df = (
        unmatched_df.unionByName(joined_df)
        .withColumns(url_columns)
        .drop(canonical_col, candidate_col, match_col)
    )
    with_rule_df = parsed_df.withColumn(
        "rule", _longest_matching_rule(col("host"), col("path"), rules)
    )
    block_rule_names = [rule.name for rule in rules if rule.verdict == BLOCK]
    is_blocked = when(col("rule").isNull(), col("listed")).otherwise(
        col("rule").isin(block_rule_names)
    )
    return with_rule_df.withColumn("verdict", when(is_blocked, BLOCK).otherwise(ALLOW))


def _longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    rules_by_priority = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    match_exprs = (
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            rule.name,
        )
        for rule in rules_by_priority
    )
    return coalesce(*match_exprs, lit(None).cast("string"))
