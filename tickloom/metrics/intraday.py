"""Intraday metric view: price, order flow and candlestick measures over bars, at grains of five minutes or more."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, min_by

from tickloom.clock import HOUR
from tickloom.metrics.fields import (
    SYMBOL,
    Aggregate,
    Dimension,
    Format,
    Formula,
    calendar_date,
    highest,
    lowest,
    periods_since_epoch,
    sample_stddev,
    summed,
    time_bucket,
)
from tickloom.metrics.view import MetricView, Source, ViewDefinition
from tickloom.operators.bars import build_single_trade_bars
from tickloom.operators.percentiles import APPROXIMATE_ACCURACY

GRAIN_MINUTES = (5, 10, 15, 20, 30, 60, 240)

TRADE_DATE = calendar_date("trade_date", "window_start")
MARKET_SESSION = Dimension(
    "market_session",
    "Market session",
    "Asia for UTC hours 0 to 7, Europa for 8 to 15 and Americas for 16 to 23.",
    ("session", "region"),
    Format.TEXT,
    f"array('Asia', 'Europa', 'Americas')[int(pmod({periods_since_epoch('window_start', 8 * HOUR)}, 3))]",
)
HOUR_OF_DAY = Dimension(
    "hour_utc",
    "Hour of day",
    "The UTC hour, from 0 to 23.",
    ("hour",),
    Format.COUNT,
    f"int(pmod({periods_since_epoch('window_start', HOUR)}, 24))",
)
WEEKDAY = Dimension(
    "weekday_no",
    "Weekday",
    "The UTC day of the week, from 1 for Sunday to 7 for Saturday.",
    ("day of week",),
    Format.COUNT,
    f"dayofweek({TRADE_DATE.sql})",
)


def trades_per_minute(minutes: int = 15) -> Formula:
    """Build the trade rate measure. The divisor is fixed, so it is only correct at a grain of `minutes`."""
    return Formula(
        "trades_per_minute",
        "Trades per minute",
        f"Trades divided by {minutes}, whatever the period's length.",
        ("frequency", "trade rate"),
        Format.NUMBER,
        f"{{trades}} / {minutes}",
    )


_PRICE_MEASURES = (
    Aggregate(
        "open_price",
        "Open",
        "Price of the period's first trade.",
        ("open", "first price"),
        Format.USD,
        "min_by(open_price, row_order)",
        across=min_by,
    ),
    Aggregate(
        "high_price",
        "High",
        "Highest price traded.",
        ("high", "peak"),
        Format.USD,
        "max(high_price)",
        across=highest,
    ),
    Aggregate(
        "low_price",
        "Low",
        "Lowest price traded.",
        ("low", "trough"),
        Format.USD,
        "min(low_price)",
        across=lowest,
    ),
    Aggregate(
        "close_price",
        "Close",
        "Price of the period's last trade.",
        ("close", "last price", "current price"),
        Format.USD,
        "max_by(close_price, row_order)",
        across=max_by,
    ),
    Formula(
        "vwap",
        "VWAP",
        "Mean price, weighted by quantity.",
        ("volume-weighted price",),
        Format.USD,
        "try_divide({notional}, {volume})",
    ),
    Formula(
        "range_usd",
        "Range",
        "High minus low.",
        ("price range",),
        Format.USD,
        "{high_price} - {low_price}",
    ),
    Formula(
        "range_pct",
        "Range (%)",
        "The range as a percentage of the low.",
        ("volatility", "amplitude"),
        Format.PERCENT,
        "try_divide({range_usd}, {low_price}) * 100",
    ),
    Formula(
        "return_pct",
        "Return (%)",
        "Change from the period's own open to its close.",
        ("change", "performance"),
        Format.PERCENT,
        "try_divide({close_price} - {open_price}, {open_price}) * 100",
    ),
    Formula(
        "vwap_distance_pct",
        "Distance from VWAP (%)",
        "How far the close lies above the volume-weighted price.",
        ("premium", "vwap gap"),
        Format.PERCENT,
        "try_divide({close_price} - {vwap}, {vwap}) * 100",
    ),
)

_FLOW_MEASURES = (
    Aggregate(
        "volume",
        "Volume",
        "Units traded.",
        ("quantity", "units"),
        Format.QUANTITY,
        "sum(volume)",
        across=summed,
    ),
    Aggregate(
        "notional",
        "Traded value",
        "Price times quantity over all trades.",
        ("turnover", "dollar volume"),
        Format.WHOLE_USD,
        "sum(notional_usd)",
        across=summed,
    ),
    Aggregate(
        "trades",
        "Trades",
        "Number of trades.",
        ("trade count", "executions"),
        Format.COUNT,
        "sum(trade_count)",
        across=summed,
    ),
    Aggregate(
        "buy_volume",
        "Buy volume",
        "Units that takers bought.",
        ("buys", "demand"),
        Format.QUANTITY,
        "sum(buy_volume)",
        across=summed,
    ),
    Aggregate(
        "sell_volume",
        "Sell volume",
        "Units that takers sold.",
        ("sells", "supply"),
        Format.QUANTITY,
        "sum(sell_volume)",
        across=summed,
    ),
    Aggregate(
        "block_trades",
        "Block trades",
        "Number of large negotiated trades.",
        ("blocks", "whale trades"),
        Format.COUNT,
        "sum(block_trade_count)",
        across=summed,
    ),
    Formula(
        "taker_imbalance",
        "Taker imbalance",
        "Buys minus sells as a fraction of volume, from -1 to 1.",
        ("sentiment", "order flow"),
        Format.FRACTION,
        "try_divide({buy_volume} - {sell_volume}, {volume})",
    ),
    Formula(
        "buy_pressure_pct",
        "Buy pressure (%)",
        "The buyers' share of volume.",
        ("buy share",),
        Format.PERCENT,
        "try_divide({buy_volume}, {volume}) * 100",
    ),
    Formula(
        "sell_pressure_pct",
        "Sell pressure (%)",
        "The sellers' share of volume.",
        ("sell share",),
        Format.PERCENT,
        "try_divide({sell_volume}, {volume}) * 100",
    ),
    Formula(
        "block_share_pct",
        "Block share (%)",
        "Block trades as a percentage of all trades.",
        ("institutional share",),
        Format.PERCENT,
        "try_divide({block_trades}, {trades}) * 100",
    ),
    Formula(
        "avg_trade_size",
        "Mean trade size",
        "Units per trade.",
        ("ticket size",),
        Format.QUANTITY,
        "try_divide({volume}, {trades})",
    ),
    trades_per_minute(),
    Formula(
        "liquidity_score",
        "Liquidity score",
        "Volume times trades, in millions.",
        ("liquidity", "activity"),
        Format.NUMBER,
        "{volume} * {trades} / 1000000",
    ),
)

_CANDLE_MEASURES = (
    Formula(
        "price_efficiency",
        "Price efficiency",
        "The net move as a fraction of the range: 1 for a straight move, null for a flat price.",
        ("directionality",),
        Format.NUMBER,
        "try_divide(abs({close_price} - {open_price}), {range_usd})",
    ),
    Formula(
        "body_pct",
        "Body (%)",
        "The share of the range between open and close.",
        ("candle body",),
        Format.PERCENT,
        "{price_efficiency} * 100",
    ),
    Formula(
        "upper_wick_pct",
        "Upper wick (%)",
        "The share of the range above the body.",
        ("upper shadow",),
        Format.PERCENT,
        "try_divide({high_price} - greatest({open_price}, {close_price}), {range_usd}) * 100",
    ),
    Formula(
        "lower_wick_pct",
        "Lower wick (%)",
        "The share of the range below the body.",
        ("lower shadow",),
        Format.PERCENT,
        "try_divide(least({open_price}, {close_price}) - {low_price}, {range_usd}) * 100",
    ),
    Formula(
        "candle_type",
        "Candle type",
        "Bullish if the close is above the open, Bearish if below, else Doji.",
        ("candle", "pattern"),
        Format.TEXT,
        "CASE sign({close_price} - {open_price}) WHEN 1 THEN 'Bullish' WHEN -1 THEN 'Bearish' ELSE 'Doji' END",
    ),
)

# These measures weight every minute equally, so they require one source row per minute.
_PER_MINUTE_MEASURES = (
    Aggregate(
        "mid_price",
        "Mid price",
        "Mean over the minutes of the midpoint between high and low.",
        ("midpoint",),
        Format.USD,
        "avg((high_price + low_price) / 2)",
    ),
    Aggregate(
        "close_stddev",
        "Deviation of closes",
        "Sample standard deviation of the minute closes.",
        ("dispersion", "standard deviation"),
        Format.USD,
        sample_stddev("close_price"),
    ),
    Aggregate(
        "close_cv_pct",
        "Variation of closes (%)",
        "The deviation of the minute closes as a percentage of their mean.",
        ("coefficient of variation",),
        Format.PERCENT,
        f"try_divide({sample_stddev('close_price')}, avg(close_price)) * 100",
    ),
)

INTRADAY = ViewDefinition(
    name="intraday",
    comment="Prices, volume, taker flow and candle shapes, from one-minute bars.",
    time_column="window_start",
    dimensions=(
        SYMBOL,
        *(time_bucket("window_start", minutes) for minutes in GRAIN_MINUTES),
        TRADE_DATE,
        MARKET_SESSION,
    ),
    measures=(
        *_PRICE_MEASURES,
        *_FLOW_MEASURES,
        *_CANDLE_MEASURES,
        *_PER_MINUTE_MEASURES,
    ),
    sources=(
        Source(
            "bars", ("*", "window_start AS row_order"), "volume > 0 AND trade_count > 0"
        ),
    ),
)
TRADES = replace(
    INTRADAY,
    name="trades",
    comment="The intraday measures that don't depend on minutes, straight from trades.",
    measures=(*_PRICE_MEASURES, *_FLOW_MEASURES, *_CANDLE_MEASURES),
    sources=(),
)


def build_intraday_view(bars: DataFrame) -> MetricView:
    """Build the intraday view over minute bars with a positive volume and trade count."""
    return INTRADAY.from_tables(bars=bars)


def build_trade_view(trades: DataFrame) -> MetricView:
    """Build a view like `build_intraday_view` directly from trades, without the per-minute measures."""
    return TRADES.over(build_single_trade_bars(trades))


def notional_where(name: str, condition: str) -> Aggregate:
    """Build a measure that sums the notional of bars matching a SQL condition, or is null if none match."""
    return Aggregate(
        name,
        "Traded value (filtered)",
        f"Traded value of the minutes where {condition}.",
        ("conditional turnover",),
        Format.WHOLE_USD,
        f"sum(notional_usd) FILTER (WHERE {condition})",
        across=summed,
    )


def close_percentile(name: str, quantile: float) -> Aggregate:
    """Build a measure for an exact, interpolated percentile of the minute closes.

    The values are buffered in memory, so use it only for periods of up to a few days.
    """
    return Aggregate(
        name,
        f"Close percentile ({quantile:.0%})",
        f"The price that {quantile:.0%} of the minute closes lie below.",
        ("close quantile",),
        Format.USD,
        f"percentile(close_price, {quantile}D)",
    )


def trade_value_percentiles(percentiles: tuple[int, ...]) -> list[Aggregate]:
    """Build trade notional measures for `build_trade_view`: approximate percentiles from one sketch, plus the max."""
    quantiles_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)

    def build_percentile_measure(index: int) -> Aggregate:
        return Aggregate(
            f"p{percentiles[index]}_value",
            f"Trade value (p{percentiles[index]})",
            f"About {percentiles[index]}% of the trades are worth this much or less.",
            ("trade value quantile",),
            Format.USD,
            f"percentile_approx(notional_usd, array({quantiles_sql}), {APPROXIMATE_ACCURACY})[{index}]",
        )

    max_measure = Aggregate(
        "max_value",
        "Largest trade",
        "The value of the largest trade.",
        ("biggest trade",),
        Format.USD,
        "max(notional_usd)",
        across=highest,
    )
    return [*map(build_percentile_measure, range(len(percentiles))), max_measure]
