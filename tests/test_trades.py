import pytest

from tests.awkward import generate_bronze_rows
from tests.compare import assert_rows_equal
from tests.rows import (
    HOURS,
    time_at,
    create_bars_df,
    make_bronze_row,
    create_df,
    create_trades_df,
)
from tickloom.clock import HOUR, to_millis
from tickloom.operators.bars import build_bars
from tickloom.operators.quality import count_rule_results
from tickloom.operators.trades import (
    TRADE_RULES,
    clean_trades,
    validate_latest_versions,
    get_quarantined_rows,
)
from tickloom.plans.loads import run_gated_loads
from tickloom.queries.defaults import LOAD_CUTOFFS
from tickloom.sources.inputs import BRONZE_TRADES


@pytest.mark.parametrize(
    ("loser", "winner"),
    [
        (make_bronze_row("a", 1, 9.0, lag_ms=5000), make_bronze_row("a", 2, 1.0)),
        (
            make_bronze_row("a", 1, 9.0, cross_sequence=7),
            make_bronze_row("a", 1, 1.0, lag_ms=51),
        ),
        (make_bronze_row("a", 1, 9.0), make_bronze_row("a", 1, 1.0, cross_sequence=1)),
        (make_bronze_row("a", 1, None, quantity=9.0), make_bronze_row("a", 1, 1.0)),
    ],
    ids=["trade time", "arrival", "sequence", "null is least"],
)
def test_deduplication_keeps_entire_row_of_latest_version(spark, loser, winner):
    for rows in ([loser, winner], [winner, loser, winner]):
        assert_rows_equal(
            create_trades_df(spark, rows).select("price", "quantity"), [(1.0, 1.0)]
        )


def test_latest_version_determines_trade_validity(spark):
    rows = [
        make_bronze_row("voided", 1),
        make_bronze_row("voided", 2, 0.0),
        make_bronze_row("fixed", 1, None),
        make_bronze_row("fixed", 2),
    ]
    assert_rows_equal(create_trades_df(spark, rows).select("trade_id"), [("fixed",)])


def test_sides_are_upper_cased_but_not_trimmed(spark):
    rows = [
        make_bronze_row(str(side), 1, taker_side=side)
        for side in ("buy", "Sell", " Sell", "", None)
    ]
    assert_rows_equal(
        create_trades_df(spark, rows).select("side"), [("BUY",), ("SELL",)]
    )


def test_time_filter_is_equivalent_before_and_after_deduplication(spark):
    bronze_df = create_df(spark, BRONZE_TRADES, generate_bronze_rows())
    since = LOAD_CUTOFFS[-1]
    assert_rows_equal(
        clean_trades(bronze_df, since),
        clean_trades(bronze_df).filter(f"trade_time_ms >= {to_millis(since)}"),
    )


def test_rules_count_nulls_as_failures_and_missing_ids_once(spark):
    rows = [
        make_bronze_row("a", 1, None, quantity=0.0),
        make_bronze_row("b", 1, lag_ms=-1),
        *[make_bronze_row(None, 1)] * 3,
    ]
    assert_rows_equal(
        count_rule_results(
            validate_latest_versions(create_df(spark, BRONZE_TRADES, rows)), TRADE_RULES
        ),
        [
            ("valid_price", "drop", 2, 1),
            ("valid_quantity", "drop", 2, 1),
            ("valid_side", "drop", 3, 0),
            ("not_null_trade_id", "drop", 2, 1),
            ("event_before_or_eq_ingested", "warn", 2, 1),
        ],
    )
    assert_rows_equal(create_trades_df(spark, rows).select("trade_id"), [("b",)])


def test_quarantine_keeps_every_row_with_null_trade_id(spark):
    rows = [
        make_bronze_row("a", 1, -1.0, taker_side=None),
        make_bronze_row("b", 1),
        make_bronze_row(None, 1),
        make_bronze_row(None, 1),
    ]
    assert_rows_equal(
        get_quarantined_rows(create_df(spark, BRONZE_TRADES, rows)).select(
            "trade_id", "failed_rules"
        ),
        [
            ("a", "valid_price,valid_side"),
            (None, "not_null_trade_id"),
            (None, "not_null_trade_id"),
        ],
    )


def test_failed_load_publishes_nothing_and_does_not_block_other_loads(spark, folder):
    rows = [
        make_bronze_row("held", 1),
        make_bronze_row(None, 2),
        make_bronze_row("good", HOURS),
        make_bronze_row("bad", HOURS, 0.0),
    ]
    for _ in range(2):
        load_results_df = run_gated_loads(create_df(spark, BRONZE_TRADES, rows), folder)
    assert_rows_equal(
        load_results_df,
        [(time_at(0), 2, 1, "failed", 0), (time_at(HOURS), 2, 0, "published", 1)],
    )
    assert_rows_equal(
        spark.read.parquet(f"{folder}/published_trades.parquet").select("trade_id"),
        [("good",)],
    )


def test_bars_match_hand_computed_values(spark):
    sell_fields = {"taker_side": "Sell", "quantity": 2.0}
    rows = [
        make_bronze_row("a", 0, 100.0),
        *[make_bronze_row("b", 10, 104.0, is_block_trade=True, **sell_fields)] * 2,
        make_bronze_row("d", 30, 98.0, cross_sequence=4),
        make_bronze_row("c", 30, 102.0, cross_sequence=5, quantity=4.0),
        make_bronze_row("e", 40, 0.0),
        make_bronze_row("f", 60, 101.0, **sell_fields),
    ]
    assert_rows_equal(
        create_bars_df(spark, rows),
        [
            (
                time_at(0),
                time_at(60),
                "AAA",
                100,
                104,
                98,
                102,
                101.75,
                8,
                814,
                4,
                6,
                2,
                0.5,
                1,
            ),
            (
                time_at(60),
                time_at(120),
                "AAA",
                101,
                101,
                101,
                101,
                101,
                2,
                202,
                1,
                0,
                2,
                -1,
                0,
            ),
        ],
    )
    assert_rows_equal(
        build_bars(create_trades_df(spark, rows), HOUR),
        [
            (
                time_at(0),
                time_at(HOURS),
                "AAA",
                100,
                104,
                98,
                101,
                101.6,
                10,
                1016,
                5,
                6,
                4,
                0.2,
                1,
            )
        ],
    )


def test_fills_of_same_order_are_sorted_lexicographically_by_trade_id(spark):
    bars_df = create_bars_df(
        spark, [make_bronze_row("9", 1, 1.0), make_bronze_row("10", 1, 2.0)]
    )
    assert_rows_equal(bars_df.select("open_price", "close_price"), [(2.0, 1.0)])
