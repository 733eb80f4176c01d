"""Generators for small edge-case tables with ties, nulls, duplicates, late-arriving rows and boundary values.

All data is synthetic, including the deliberately corrupted payloads.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.rows import append_rows
from tickloom.clock import to_millis
from tickloom.queries.defaults import AS_OF, LOAD_CUTOFFS
from tickloom.sources import inputs

EDGE_CASE_SYMBOLS = ("BTCUSDT", "BTCUSDT", "btcusdt", "ØÑUSDT", "")

# Trades cluster around the timestamps at which some query changes its behaviour.
_BOUNDARY_TIMES = (
    AS_OF,
    AS_OF - timedelta(minutes=5),
    AS_OF - timedelta(minutes=47),
    AS_OF - timedelta(hours=4),
    AS_OF - timedelta(days=1),
    AS_OF - timedelta(days=1, minutes=-13),
    AS_OF - timedelta(days=7),
    AS_OF - timedelta(days=14),
    *LOAD_CUTOFFS,
    datetime(2024, 1, 30),
    datetime(2024, 1, 28),
    datetime(2024, 1, 1),
    datetime(2023, 11, 2),
)
_OFFSETS_MS = (
    0,
    0,
    -1,
    1,
    59_999,
    60_000,
    -60_000,
    180_000,
    300_000,
    -300_000,
    -300_001,
    900_000,
    -7_200_000,
)
_LAGS_MS = (0, 40, 40, 40, -15, 5000, 5001, 300_000, 300_001, 3_000_000, 700_000_000)


def generate_bronze_rows(seed: int = 1, trades: int = 500) -> list[dict]:
    """Generate bronze trades whose versions can differ in any column. One hot key holds a third of the rows."""
    rng = random.Random(seed)
    choices = {
        "symbol": EDGE_CASE_SYMBOLS,
        "price": (*(100 + step / 4 for step in range(20)), 0.0, -3.0, None),
        "quantity": (*(step / 8 for step in range(1, 20)), 0.0, -1.0, None),
        "taker_side": (*["Buy", "Sell"] * 7, "buy", "SELL", " Sell", "", None),
        "cross_sequence": (1, 2, 3),
        "is_block_trade": (True, False, False),
    }

    def generate_trade(trade_id: str | None) -> dict:
        trade_time = to_millis(rng.choice(_BOUNDARY_TIMES)) + rng.choice(_OFFSETS_MS)
        values = {column: rng.choice(options) for column, options in choices.items()}
        return {
            "trade_id": trade_id,
            "trade_time": trade_time,
            "ingested_at": trade_time + rng.choice(_LAGS_MS),
            **values,
        }

    rows = [generate_trade(None) for _ in range(6)]
    for i in range(trades):
        row = generate_trade(str(i) if i else "")
        rows.append(row)
        while rng.random() < 0.4:
            update = generate_trade(row["trade_id"])
            row = row | {
                column: update[column]
                for column in rng.sample(sorted(update), rng.randrange(4))
            }
            rows.append(row)
    rows += [
        generate_trade(f"flat-{i}") | {"symbol": "FLAT", "price": 0.1}
        for i in range(60)
    ]
    rows += [
        generate_trade("only") | {"symbol": "ONE"},
        generate_trade("void") | {"symbol": "VOID", "price": None},
    ]
    hot_key_row = generate_trade("hot")
    rows += [
        hot_key_row | {"ingested_at": hot_key_row["ingested_at"] + rng.randrange(9)}
        for _ in range(len(rows) // 2)
    ]
    rng.shuffle(rows)
    return rows


def generate_frame_rows(seed: int = 2) -> list[tuple]:
    rng = random.Random(seed)
    key_to_column = dict(
        zip(("i", "s", "p", "v", "S", "T", "seq", "BT"), inputs.BRONZE_TRADES.columns)
    )
    trades = generate_bronze_rows(seed, trades=200)

    def generate_item() -> object:
        trade = rng.choice(trades)
        valid = {key: trade[column] for key, column in key_to_column.items()}
        quoted = valid | {key: str(valid[key]) for key in ("p", "v", "T", "seq")}
        partial = {key: valid[key] for key in rng.sample(sorted(valid), 7)}
        unparseable = valid | {
            rng.choice(["p", "v", "T", "seq"]): rng.choice(
                ["NaN", "1,5", "", "1e999", [1]]
            )
        }
        return rng.choice(
            [
                valid,
                valid,
                valid,
                quoted,
                quoted,
                partial,
                unparseable,
                None,
                7,
                "text",
                [valid],
            ]
        )

    def generate_payload() -> str | None:
        topic = rng.choice(
            [*["publicTrade."] * 6, "publictrade.", "replay.publicTrade."]
        ) + rng.choice(EDGE_CASE_SYMBOLS)
        items = [generate_item() for _ in range(rng.randrange(6))]
        text = json.dumps(
            {
                "topic": topic,
                "data": rng.choice([*[items] * 9, None, {"s": "X"}, "[]", 3]),
            }
        )
        malformed = [
            None,
            "",
            "null",
            "[]",
            f"[{text}]",
            text[:-1],
            text[:25],
            f"{text} x",
            text * 2,
        ]
        return rng.choice(
            [*[text] * 30, '{"op":"pong"}', json.dumps({"topic": topic}), *malformed]
        )

    def generate_received_at() -> int:
        return to_millis(rng.choice(_BOUNDARY_TIMES)) + rng.choice(_OFFSETS_MS)

    frames = [
        (i, rng.choice([1, 1, 2, 3]), generate_received_at(), generate_payload())
        for i in range(400)
    ]
    return [*frames, (400, 4, generate_received_at(), None)]


def generate_forecast_rows(seed: int = 3) -> list[tuple]:
    rng = random.Random(seed)
    latest_issued_at = datetime(2024, 1, 31, 13, 45)
    rows = []
    for issued_at in (
        latest_issued_at - timedelta(hours=hours) for hours in (0, 1, 8, 16, 24)
    ):
        for symbol in ("BTCUSDT", "btcusdt", "FLAT", "UNTRADED"):
            for step in range(-2, 96):
                forecast = rng.choice(
                    [*(100 + quarter / 4 for quarter in range(12)), 0.0, -2.0, None]
                )
                lower = rng.choice([forecast, (forecast or 0) - 1, 99.0, None])
                upper = rng.choice([forecast, 103.0, 104.75, None])
                rows.append(
                    (
                        issued_at + timedelta(minutes=15 * step),
                        symbol,
                        forecast,
                        lower,
                        upper,
                        issued_at,
                    )
                )
    # The run's end time comes from an invalid point that is not aligned to the 15-minute grid.
    return [
        *rows,
        (
            latest_issued_at + timedelta(days=1, seconds=-1),
            "ONE",
            None,
            None,
            None,
            latest_issued_at,
        ),
    ]


def generate_venue_rows(seed: int = 4) -> list[dict]:
    rng = random.Random(seed)
    prices = [
        Decimal(text)
        for text in ("101.5", "99.12345678", "9999999999.99999999", "100", "0")
    ]
    quantities = [
        Decimal(text) for text in ("0.00000001", "2.5", "123456.78901234", "1", "0")
    ]
    times = [
        to_millis(boundary) + offset
        for boundary in _BOUNDARY_TIMES[:5]
        for offset in _OFFSETS_MS[:6]
    ]
    return [
        {
            "trade_id": rng.randrange(90),
            "symbol": rng.choice(EDGE_CASE_SYMBOLS),
            "price": rng.choice(prices),
            "quantity": rng.choice(quantities),
            "trade_time": rng.choice(times),
            "is_buyer_maker": rng.choice([True, False, True, False, None]),
            "ingested_at": rng.choice(times[:2]),
        }
        for _ in range(900)
    ]


def generate_listing_rows(seed: int = 5) -> list[tuple]:
    rng = random.Random(seed)
    rows = [
        (
            change_id,
            rng.choice(EDGE_CASE_SYMBOLS) if change_id % 9 else f"RARE{change_id % 20}",
            rng.choice([*["UPDATE"] * 8, "INSERT", "DELETE", "DELETE", "delete"]),
            datetime(2024, 1, 31, 20) + timedelta(minutes=4 * rng.randrange(120)),
            rng.choice([*[1.0] * 7, None]),
            rng.choice([*["Trading"] * 9, "trading", None]),
            rng.choice([None, f"remark {change_id}"]),
            rng.randrange(1000),
        )
        for change_id in range(400)
    ]
    rows += rng.sample(rows, 40)
    rng.shuffle(rows)
    return rows


def write_edge_case_tables(data_dir: str) -> None:
    """Write all six input tables, each as two files."""
    lookbacks = [
        ("1d", 1440, 5),
        ("2min", 2, 1),
        ("6min", 6, 2),
        ("7min", 7, 3),
        ("4h", 240, 4),
        ("now", 0, 0),
    ]
    for table, rows in (
        (inputs.BRONZE_TRADES, generate_bronze_rows()),
        (inputs.FEED_FRAMES, generate_frame_rows()),
        (inputs.HOSTED_FORECASTS, generate_forecast_rows()),
        (inputs.SECOND_VENUE_TRADES, generate_venue_rows()),
        (inputs.LISTING_CHANGES, generate_listing_rows()),
        (inputs.LOOKBACKS, lookbacks),
    ):
        append_rows(data_dir, table, rows[::2])
        append_rows(data_dir, table, rows[1::2])
