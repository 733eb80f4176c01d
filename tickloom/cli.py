"""The command line: run the recurring jobs, a named query or an ad hoc question."""

import argparse
import difflib
import inspect
import logging
import re
import signal
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tickloom.clock import to_utc
from tickloom.forecasting.models import MODELS
from tickloom.operators.quality import Action, Rule
from tickloom.operators.trades import TRADE_RULES
from tickloom.plans.gold import DEFAULT_FORECAST, ForecastSettings
from tickloom.plans.lake import Lake
from tickloom.plans.notices import publish_alert_notices
from tickloom.plans.questions import VIEW_FACTORIES, Question, run_metric_query
from tickloom.plans.refresh import refresh
from tickloom.plans.silver import refresh_silver
from tickloom.queries import get_all_queries
from tickloom.session import build_session
from tickloom.streaming.heartbeat import update_heartbeats
from tickloom.streaming.ingest import ingest_feed
from tickloom.streaming.listings import update_listing_history, update_listings
from tickloom.streaming.outbox import send_block_trades
from tickloom.streaming.runner import Pace
from tickloom.streaming.ticker import update_ticker
from tickloom.streaming.watermarked import emit_closed_bars, emit_first_deliveries

STREAM_JOBS = {
    "silver": refresh_silver,
    "ticker": update_ticker,
    "heartbeats": update_heartbeats,
    "block-trades": send_block_trades,
    "first-deliveries": emit_first_deliveries,
    "closed-bars": emit_closed_bars,
    "listings": update_listings,
    "listing-history": update_listing_history,
}
# How to read a query's parameter from text, by the type of its default.
_PARSERS_BY_TYPE = {
    int: int,
    float: float,
    str: str,
    timedelta: lambda text: pd.Timedelta(text).to_pytimedelta(),
}


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Decode new feed frames into a bronze table."""
    print(
        ingest_feed(
            spark,
            args.frames,
            args.topic,
            args.bronze,
            Pace(args.every, args.batch_files),
        )
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring silver, bars and forecast up to date with new bronze rows."""
    horizon = timedelta(hours=args.horizon_hours)
    settings = ForecastSettings(args.training_days, horizon, args.width, args.model)
    rules = (
        *TRADE_RULES,
        *(Rule(name, condition, Action.DROP) for name, condition in args.require),
    )
    refresh(spark, args.bronze, args.target, args.as_of, settings, rules, args.full)


def _alerts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check all alerts, and log those that are raised or withdrawn since the last check."""
    lake = Lake(spark, args.data)
    _write_or_show(
        publish_alert_notices(lake.trades(), lake.forecasts(), args.target, args.as_of),
        args,
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one streaming job on bronze trades or listing changes."""
    STREAM_JOBS[args.job](
        spark, args.source, args.target, Pace(args.every, args.batch_files)
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a data folder."""
    query = get_all_queries()[args.name]
    accepted = inspect.signature(query).parameters
    if args.target and "target" not in accepted:
        raise ValueError(
            f"{args.name} keeps no tables in a target; use --output to store its result"
        )
    options = {
        name: getattr(args, name) for name in ("as_of", "target") if name in accepted
    }
    settable = {
        name: type(each.default)
        for name, each in accepted.items()
        if type(each.default) in _PARSERS_BY_TYPE
    }
    for name, _, text in (setting.partition("=") for setting in args.set):
        if name not in settable:
            raise ValueError(
                f"{args.name} has no parameter {name!r} to set; it has {', '.join(settable) or 'none'}"
            )
        options[name] = _PARSERS_BY_TYPE[settable[name]](text)
    _write_or_show(query(spark, args.data, **options), args)


def _ask(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ask a metric view of a data folder an ad hoc question."""
    parts = (
        "view",
        "dimensions",
        "measures",
        "since",
        "where",
        "over",
        "having",
        "order_by",
    )
    mappings = {
        part: dict(getattr(args, part)) for part in ("aggregates", "between", "define")
    }
    question = Question(**mappings, **{part: getattr(args, part) for part in parts})
    _write_or_show(
        run_metric_query(
            question, Lake(spark, args.data, args.own_forecast), args.as_of
        ),
        args,
    )


def _write_or_show(rows: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(args.rows, truncate=False)


def _moment(text: str) -> datetime:
    try:
        return to_utc(datetime.fromisoformat(text))
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"expected a time like 2024-01-31T13:47, not {text!r}"
        ) from None


def _query_name(text: str) -> str:
    if text not in get_all_queries():
        similar = (
            ", ".join(difflib.get_close_matches(text, get_all_queries(), cutoff=0.4))
            or "none"
        )
        raise argparse.ArgumentTypeError(
            f"there is no query {text!r}; similar names: {similar}"
        )
    return text


def _aggregate(text: str) -> tuple[str, tuple[str, str]]:
    if not (match := re.fullmatch(r"(\w+):(\w+)", text)):
        raise argparse.ArgumentTypeError(
            f"expected FUNCTION:MEASURE, such as avg:range_pct, not {text!r}"
        )
    function, measure = match.groups()
    return f"{function}_{measure}", (function, measure)


def _named_sql(text: str) -> tuple[str, str]:
    if not (match := re.fullmatch(r"(\w+)=(.+)", text, re.DOTALL)):
        raise argparse.ArgumentTypeError(f"expected NAME=SQL, not {text!r}")
    return match.groups()


def _bounds(text: str) -> tuple[str, tuple[datetime | None, ...]]:
    if not (match := re.fullmatch(r"(\w+)=(.*)\.\.(.*)", text)):
        raise argparse.ArgumentTypeError(
            f"expected DIMENSION=FIRST..LAST, either of which may be empty, not {text!r}"
        )
    name, *ends = match.groups()
    return name, tuple(_moment(end) if end else None for end in ends)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickloom", description="Trade feed analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master URL, where spark-submit doesn't give one"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named queries.")

    def command(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, parents=parents
        )
        added.set_defaults(run=run)
        return added

    paced = argparse.ArgumentParser(add_help=False)
    paced.add_argument(
        "--every", help="keep polling at this interval, such as '10 seconds'"
    )
    paced.add_argument("--batch-files", type=int, help="files per micro-batch")
    timed = argparse.ArgumentParser(add_help=False)
    timed.add_argument(
        "--as-of",
        type=_moment,
        default=datetime.now(UTC),
        help="UTC time; default: now",
    )
    shown = argparse.ArgumentParser(add_help=False)
    shown.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of printing it",
    )
    shown.add_argument("--rows", type=int, default=20, help="how many rows to print")
    named_sql = {"nargs": "+", "type": _named_sql, "default": (), "metavar": "NAME=SQL"}

    ingest = command(_ingest, paced)
    ingest.add_argument("frames", help="folder of landed frames")
    ingest.add_argument("bronze", help="bronze table to append to")
    ingest.add_argument(
        "--topic",
        help="one topic, such as publicTrade.BTCUSDT; default: all trade topics",
    )

    layers = command(_refresh, timed)
    layers.add_argument("bronze", help="bronze table to read")
    layers.add_argument("target", help="folder of the stored tables")
    layers.add_argument("--model", choices=MODELS, default=DEFAULT_FORECAST.model)
    layers.add_argument(
        "--training-days", type=int, default=DEFAULT_FORECAST.training_days
    )
    layers.add_argument(
        "--horizon-hours",
        type=float,
        default=DEFAULT_FORECAST.horizon / timedelta(hours=1),
    )
    layers.add_argument(
        "--width",
        type=float,
        default=DEFAULT_FORECAST.width,
        help="coverage of the band",
    )
    layers.add_argument(
        "--require", **named_sql, help="further conditions that a trade must meet"
    )
    layers.add_argument(
        "--full",
        action="store_true",
        help="rebuild the tables in place from all of bronze",
    )

    alerts = command(_alerts, timed, shown)
    alerts.add_argument("data", help="data folder")
    alerts.add_argument("target", help="folder of the notice log")

    stream = command(_stream, paced)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument("source", help="table to read")
    stream.add_argument("target", help="folder of the stored tables")

    query = command(_query, timed, shown)
    query.add_argument("name", type=_query_name, help="see the list command")
    query.add_argument("data", help="data folder")
    query.add_argument("--target", help="folder for the tables that the query stores")
    query.add_argument(
        "--set",
        nargs="+",
        default=(),
        metavar="NAME=VALUE",
        help="such as days=30 or limit=10min",
    )

    ask = command(_ask, timed, shown)
    ask.add_argument("view", choices=VIEW_FACTORIES)
    ask.add_argument("data", help="data folder")
    ask.add_argument(
        "--by", dest="dimensions", nargs="+", default=(), help="dimensions to group by"
    )
    ask.add_argument("--measures", nargs="+", default=())
    ask.add_argument(
        "--since", type=_moment, help="skip source rows before this UTC time"
    )
    ask.add_argument(
        "--between",
        nargs="+",
        type=_bounds,
        default=(),
        metavar="DIMENSION=FIRST..LAST",
    )
    ask.add_argument(
        "--define",
        **named_sql,
        help="further measures, such as 'net={buy_volume} - {sell_volume}'",
    )
    ask.add_argument(
        "--own-forecast",
        action="store_true",
        help="use the stored forecast even beside hosted ones",
    )
    ask.add_argument("--where", help="SQL condition on dimensions")
    ask.add_argument(
        "--over",
        nargs="+",
        default=(),
        help="finer dimensions for --aggregates to fold",
    )
    ask.add_argument(
        "--aggregates",
        nargs="+",
        type=_aggregate,
        default=(),
        metavar="FUNCTION:MEASURE",
    )
    ask.add_argument("--having", help="SQL condition on the result's columns")
    ask.add_argument("--order-by", nargs="+", default=(), metavar="COLUMN[:desc]")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in `argv`, by default the process's arguments."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(
        format="%(asctime)s %(name)s: %(message)s", level=logging.CRITICAL
    )
    logging.getLogger("tickloom").setLevel(logging.INFO)
    spark = build_session(args.master)
    # Stop by unwinding, so that a stream is closed and reports what it did.
    for stop in (signal.SIGINT, signal.SIGTERM):
        signal.signal(stop, signal.default_int_handler)
    try:
        args.run(spark, args)
    except KeyboardInterrupt:
        parser.exit(130, f"{parser.prog}: stopped; the next run continues from here\n")
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as error:
        parser.exit(2, f"{parser.prog}: error: {str(error).strip().splitlines()[0]}\n")
