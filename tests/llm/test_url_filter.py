import pytest
from pyspark.sql.functions import col, expr

from tests.compare import assert_rows_equal
from tests.llm.corpus import get_executed_plan, with_conflicting_columns
from tickloom.llm.bloom import BROADCAST_BLOCKS, BlockedBloomFilter
from tickloom.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from tickloom.llm.urls import canonicalize_url
from tickloom.session import defaults_applied

RULES = [
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(ALLOW, "a.example.org", "/es/ok"),
]


def create_urls_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def test_canonicalizes_url_variants(spark):
    # The credentials are made up.
    cases = {
        "HTTP://user:pw@WWW.Example.COM.:80/a/./b/../c//?utm_source=x&b=2&a=1#top": "example.com/a/c?a=1&b=2",
        "https://example.com:443": "example.com",
        "https://example.com:8080/../A?": "example.com:8080/A",
        "https://example.com/%7euser/%41%2F%zz%+x?q=%31+%26": "example.com/~user/A%2F%zz%+x?q=1+%26",
        "https://É.example/é?fbclid=1": "É.example/é",
        "https:///path": None,
        "example.com/a": None,
        None: None,
    }
    assert_rows_equal(
        create_urls_df(spark, cases).select("url", canonicalize_url(col("url"))),
        list(cases.items()),
    )


def test_applies_longest_matching_rule_before_blocklist(spark):
    cases = [
        (
            "http://Example.ORG/es/1?x=/#y",
            "example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        (
            "http://b.a.example.org/es/okay",
            "b.a.example.org",
            "/es/okay",
            "a.example.org/es/ok",
            ALLOW,
        ),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
        ("http://listed.org/x", "listed.org", "/x", "org/", ALLOW),
        ("http://listed.org?x", "listed.org", "", None, ALLOW),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, ALLOW),
        ("https://www.listed.net/x/#top", "www.listed.net", "/x/", None, BLOCK),
        ("https://www.listed.net/x/#top", "www.listed.net", "/x/", None, BLOCK),
        ("a://b\n/c://d" + "e" * 100_000, "b\n", "/c://d" + "e" * 100_000, None, ALLOW),
        *((url, "", "", None, ALLOW) for url in (None, "", "example.org/es/")),
    ]
    pages_df = with_conflicting_columns(
        create_urls_df(spark, [case[0] for case in cases]),
        "host",
        "verdict",
        "canonical",
        "block",
    )
    blocklist_df = create_urls_df(
        spark,
        ["http://listed.net/x", "http://listed.net/x", "http://listed.org/x", None, ""],
    )
    classified_df = classify_urls(pages_df, blocklist_df, RULES)
    assert_rows_equal(
        classified_df.select("url", "host", "path", "rule", "verdict"), cases
    )
    assert_rows_equal(
        classified_df.select("canonical", "block").distinct(), [("mine", "mine")]
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(60_000).selectExpr(
        "string(id) AS key", "id < 10000 AS is_member"
    )
    probed_df = BlockedBloomFilter.of(keys_df.filter("is_member").select("key")).probe(
        keys_df, "key", "passes"
    )
    positive_rates = dict(
        probed_df.groupBy("is_member").agg(expr("avg(int(passes))")).collect()
    )
    assert positive_rates[True] == 1 and positive_rates[False] < 0.01


@pytest.mark.parametrize(
    "broadcast_blocks", [BROADCAST_BLOCKS, 0], ids=["broadcast", "joined"]
)
def test_exact_join_removes_false_positives_from_saturated_bloom_filter(
    spark, broadcast_blocks
):
    numbers_df = spark.range(3000).selectExpr("greatest(id, 1000) AS number")
    pages_df = numbers_df.selectExpr(
        "concat('http://a.net/', number) AS url", "number % 4 = 0 AS bad"
    )
    with defaults_applied(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        classified_df = classify_urls(
            pages_df,
            pages_df.filter("bad"),
            bits_per_url=3,
            broadcast_blocks=broadcast_blocks,
        )
        plan = get_executed_plan(classified_df)
        assert_rows_equal(
            classified_df.groupBy("bad", "verdict").count(),
            [(True, BLOCK, 1500), (False, ALLOW, 1500)],
        )
    assert "ShuffledHashJoin" in plan and ("BroadcastHashJoin" in plan) == bool(
        broadcast_blocks
    )


def test_empty_tables_block_nothing(spark):
    urls_df = create_urls_df(spark, ["http://a.net/"])
    empty_df = create_urls_df(spark, [])
    assert_rows_equal(
        classify_urls(urls_df, empty_df).select("rule", "verdict"), [(None, ALLOW)]
    )
    assert classify_urls(empty_df, urls_df, RULES).isEmpty()
