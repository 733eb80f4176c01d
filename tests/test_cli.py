from datetime import timedelta

import pytest

from tests.compare import assert_matches_reference_sql, assert_rows_equal
from tickloom import cli
from tickloom.queries import get_all_queries
from tickloom.sources.inputs import BRONZE_TRADES, FEED_FRAMES, LISTING_CHANGES

AS_OF_ARGS = ("--as-of", "2024-01-31T13:47")


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Return a function that runs a CLI command in the test Spark session and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    monkeypatch.setattr(cli.signal, "signal", lambda signum, handler: None)

    def run_command(*argv):
        cli.main(argv)
        return capsys.readouterr().out

    return run_command


def test_list_prints_all_query_names(run):
    assert [line.split()[0] for line in run("list").splitlines()] == list(
        get_all_queries()
    )


def test_query_writes_to_output_directory(spark, run, sample_dir, folder):
    run("query", "kpis_24h", sample_dir, *AS_OF_ARGS, "--output", f"{folder}/out")
    assert_matches_reference_sql(
        spark.read.parquet(f"{folder}/out"), "kpis_24h", sample_dir
    )


def test_set_option_overrides_query_parameters(spark, run, sample_dir, folder):
    run(
        "query",
        "alert_abnormal_volume",
        sample_dir,
        "--set",
        "factor=3",
        "baseline=2d",
        "--output",
        f"{folder}/out",
    )
    expected_df = get_all_queries()["alert_abnormal_volume"](
        spark, sample_dir, 3.0, timedelta(days=2)
    )
    assert_rows_equal(spark.read.parquet(f"{folder}/out"), expected_df)


def test_ingest_refresh_ask_and_alerts_end_to_end(run, awkward_dir, folder):
    bronze_path = BRONZE_TRADES.path_in(folder)
    assert "rows_sent=" in run("ingest", FEED_FRAMES.path_in(awkward_dir), bronze_path)
    run("refresh", bronze_path, folder, *AS_OF_ARGS, "--horizon-hours", "24")
    assert "0-1h" in run(
        "ask", "forecast", folder, "--by", "horizon_bucket", "--measures", "points"
    )
    rollup_args = [
        "--by",
        "market_session",
        "--over",
        "ts_1h",
        "--aggregates",
        "avg:range_pct",
    ]
    assert "avg_range_pct" in run(
        "ask", "intraday", folder, *rollup_args, "--order-by", "avg_range_pct:desc"
    )
    custom_measure_args = [
        "--measures",
        "net",
        "--define",
        "net={buy_volume} - {sell_volume}",
    ]
    daily_output = run(
        "ask",
        "intraday",
        folder,
        "--by",
        "trade_date",
        *custom_measure_args,
        "--between",
        "trade_date=2024-01-31..",
    )
    assert "2024-01-31" in daily_output and "2024-01-30" not in daily_output
    assert "raised" in run("alerts", folder, folder, *AS_OF_ARGS)

    run(
        "refresh",
        bronze_path,
        folder,
        *AS_OF_ARGS,
        "--full",
        "--require",
        "nothing=false",
    )
    assert "withdrawn" in run("alerts", folder, folder, *AS_OF_ARGS)


def test_unknown_measure_exits_with_error_message(run, sample_dir, capsys):
    with pytest.raises(SystemExit):
        run("ask", "intraday", sample_dir, "--measures", "volme")
    assert "no measure 'volme'" in capsys.readouterr().err
