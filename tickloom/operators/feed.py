"""Decode the exchange's JSON frames into bronze trades and report connection health."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    from_json,
    get,
    inline,
    lit,
    map_contains_key,
    posexplode_outer,
    regexp_replace,
    sha2,
    timestamp_millis,
    unix_millis,
    when,
    zip_with,
)

from tickloom.clock import MINUTE
from tickloom.functions.numeric import parse_finite_double
from tickloom.operators.windows import with_next_time
from tickloom.sources.inputs import BRONZE_TRADES
from tickloom.sources.table import Table

TRADE_TOPIC_PREFIX = "publicTrade."
# Keys required in every trade item: id, symbol, price, quantity, side, time and sequence.
REQUIRED_KEYS = ("i", "s", "p", "v", "S", "T", "seq")
WHOLE_FRAME_INDEX = -1

# The bronze schema plus lineage columns identifying the source frame and item.
BRONZE_WITH_LINEAGE = Table(
    BRONZE_TRADES.name,
    {"frame_id": "bigint", "item_index": "int", **BRONZE_TRADES.types},
)
FEED_REJECTS = Table(
    "feed_rejects",
    {
        "frame_id": "bigint",
        "item_index": "int",
        "reason": "string",
        "received_at": "bigint",
        "payload": "string",
    },
)

# Items are maps because the keys `s` and `S` differ only in case, and a null differs from an absent key.
_ITEM_TYPE = "map<string, string>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
# Matches the block trade key, literal or Unicode-escaped, up to the opening quote of a string value.
_QUOTED_FLAG_PATTERN = r'"(?:B|\\u0042)(?:T|\\u0054)"\s*:\s*"'
# Matches escaped quotes, and escaped backslashes so they are not mistaken for the start of an escaped quote.
_ESCAPED_QUOTE_PATTERN = r'\\(?:["\\]|u0022)'


def _expand_struct_once(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, using a generator so downstream filters cannot re-evaluate the struct."""
    return df.select("*", inline(array(struct)))


def _parse_envelope(text: Column, data_type: str) -> Column:
    """Parse an envelope's `messages` with `data` as `data_type`. A corrupt record's raw text goes in `misfit`."""
    return from_json(
        text,
        f"messages array<struct<topic: string, data: {data_type}>>, misfit string",
        _STRICT_JSON_OPTIONS,
    )


def _build_frame_struct(
    messages: Column, items: Column, has_bad_data: Column
) -> Column:
    """Return the parsed frame as a struct, or null unless exactly one object lies between the two sentinels."""
    leading, message, trailing = (get(messages, index) for index in range(3))
    has_sentinels = (
        (array_size(messages) == 3)
        & (leading["topic"] == col("seal"))
        & (trailing["topic"] == col("seal"))
    )
    fields = (
        message["topic"].alias("topic"),
        items.alias("items"),
        has_bad_data.alias("has_bad_data"),
    )
    return when(has_sentinels & message.isNotNull(), F.struct(*fields))


def _parse_corrupt_frame(text: Column) -> Column:
    """Parse a frame that has a type mismatch, validating each item separately.

    When parsed as strings, a JSON object and a string containing one are indistinguishable. Once escaped quotes
    are masked, only the object still contains a quote.
    """

    def get_data(envelope: Column) -> Column:
        return get(envelope["messages"], 1)["data"]

    def parse_if_object(masked_item: Column, item: Column) -> Column:
        return when(
            masked_item.startswith("{") & masked_item.contains('"'),
            from_json(item, _ITEM_TYPE),
        )

    string_envelope = _parse_envelope(text, "string")
    array_envelope = _parse_envelope(text, "array<string>")
    masked_envelope = _parse_envelope(
        regexp_replace(text, _ESCAPED_QUOTE_PATTERN, "_"), "array<string>"
    )
    items = zip_with(
        get_data(masked_envelope), get_data(array_envelope), parse_if_object
    )
    return when(
        string_envelope["misfit"].isNull(),
        _build_frame_struct(
            string_envelope["messages"], items, array_envelope["misfit"].isNotNull()
        ),
    )


def parse_frames(frames_df: DataFrame) -> DataFrame:
    """Add `is_object`, `topic`, `items` and `has_bad_data` to each frame. Supports streaming DataFrames.

    Spark's JSON parsers stop after the first value and ignore trailing content. To check that a payload is exactly
    one complete value, it is wrapped in an envelope between two sentinels and must be the only value between them.
    The sentinel (`seal`) is the payload's hash, so it cannot occur in the payload.

    Schema-based parsing is fast, but a single type mismatch fails the whole frame. Only those corrupt records
    are parsed again.
    """
    sentinel = concat(lit('{"topic":"'), "seal", lit('"}'))
    # Values are parsed as strings, so prefix a quoted flag with a space to distinguish it from the literal `true`.
    raw_payload = col("payload")
    may_have_quoted_flag = raw_payload.contains('"true"') | raw_payload.contains("\\")
    payload = when(
        may_have_quoted_flag, regexp_replace(raw_payload, _QUOTED_FLAG_PATTERN, "$0 ")
    ).otherwise(raw_payload)
    envelope = concat(
        lit('{"messages":['), sentinel, lit(","), payload, lit(","), sentinel, lit("]}")
    )
    first_pass_df = _expand_struct_once(
        frames_df.withColumn("seal", sha2("payload", 256)),
        _parse_envelope(envelope, f"array<{_ITEM_TYPE}>"),
    )
    messages = col("messages")
    corrupt_record = col("misfit")
    well_formed_frame = _build_frame_struct(
        messages, get(messages, 1)["data"], has_bad_data=lit(False)
    )
    parsed = when(corrupt_record.isNull(), well_formed_frame).otherwise(
        _parse_corrupt_frame(corrupt_record)
    )
    return _expand_struct_once(first_pass_df, F.struct(parsed.alias("parsed"))).select(
        *frames_df.columns, col("parsed").isNotNull().alias("is_object"), "parsed.*"
    )


def _is_trade_topic(topic: str | None = None) -> Column:
    matches = (
        col("topic").startswith(TRADE_TOPIC_PREFIX)
        if topic is None
        else col("topic") == topic
    )
    return coalesce(matches, lit(False))


def _prefilter_by_topic(frames_df: DataFrame, topic: str) -> DataFrame:
    """Drop frames for other topics before parsing. Frames with escapes are kept, as these could encode `topic`."""
    payload = col("payload")
    is_other_topic = (
        ~payload.contains(topic)
        & ~payload.contains("\\")
        & payload.rlike(r'"topic":\s*"[^"]*"')
    )
    return frames_df.filter(payload.isNull() | ~is_other_topic)


def decode_frames(frames_df: DataFrame, topic: str | None = None) -> DataFrame:
    """Return one row per trade item for `topic` (default: all trade topics) and one per fully rejected frame.

    `reason` holds the rejection reason and is null for accepted trades; use `get_accepted_trades` and `rejects`
    to split the result. Acknowledgements, pongs and other topics produce no rows. Supports streaming DataFrames.
    """
    if topic is not None:
        frames_df = _prefilter_by_topic(frames_df, topic)
    matches_topic = _is_trade_topic(topic)
    frame_error = when(~col("is_object"), "bad_json").when(
        matches_topic & col("has_bad_data"), "bad_data"
    )
    items_df = (
        parse_frames(frames_df)
        .select(
            "frame_id",
            "received_at",
            "payload",
            frame_error.alias("frame_fault"),
            posexplode_outer(when(matches_topic, col("items"))).alias(
                "position", "item"
            ),
        )
        .filter("position IS NOT NULL OR frame_fault IS NOT NULL")
    )
    item = col("item")
    numeric_fields = F.struct(
        parse_finite_double(item["p"]).alias("price"),
        parse_finite_double(item["v"]).alias("quantity"),
        item["T"].try_cast("bigint").alias("trade_time"),
        item["seq"].try_cast("bigint").alias("cross_sequence"),
    )
    is_complete = item["s"].isNotNull()
    for key in REQUIRED_KEYS:
        is_complete &= map_contains_key(item, key)
    has_invalid_number = expr(
        "price IS NULL OR quantity IS NULL OR trade_time IS NULL OR cross_sequence IS NULL"
    )
    reason = coalesce(
        "frame_fault",
        when(~is_complete, "missing_key").when(has_invalid_number, "bad_number"),
    )
    return _expand_struct_once(items_df, numeric_fields).select(
        "frame_id",
        coalesce("position", lit(WHOLE_FRAME_INDEX)).alias("item_index"),
        reason.alias("reason"),
        when(reason.isNotNull(), col("payload")).alias("payload"),
        item["i"].alias("trade_id"),
        item["s"].alias("symbol"),
        "price",
        "quantity",
        item["S"].alias("taker_side"),
        "trade_time",
        "cross_sequence",
        item["BT"].eqNullSafe("true").alias("is_block_trade"),
        col("received_at").alias("ingested_at"),
    )


def get_accepted_trades(decoded_df: DataFrame) -> DataFrame:
    """Return the accepted rows from `decode_frames` as bronze rows with lineage columns."""
    return decoded_df.filter("reason IS NULL").selectExpr(*BRONZE_WITH_LINEAGE.columns)


def rejects(decoded_df: DataFrame) -> DataFrame:
    """Return the rejected frames and items from `decode_frames`, with their payloads for repair and replay."""
    rejected_df = decoded_df.filter("reason IS NOT NULL").withColumnRenamed(
        "ingested_at", "received_at"
    )
    return rejected_df.selectExpr(*FEED_REJECTS.columns)


def summarize_connection_health(frames_df: DataFrame) -> DataFrame:
    """Return each connection's first and last frame times, frame and item counts, and longest gap between frames."""
    is_object = col("is_object")
    is_trade = _is_trade_topic()
    counts = {
        "frames": F.count("*"),
        "trade_frames": count_if(is_trade),
        "other_frames": count_if(is_object & ~is_trade),
        "bad_frames": count_if(~is_object),
        "trade_items": F.sum(coalesce(when(is_trade, array_size("items")), lit(0))),
    }
    arrivals_df = (
        parse_frames(frames_df)
        .groupBy("connection_id", "received_at")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .withColumn("received_ts", timestamp_millis("received_at"))
    )
    # Frames with the same receive time have a gap of 0 ms.
    gap_ms = coalesce(
        unix_millis("next_ts") - col("received_at"), when(col("frames") > 1, 0)
    )
    return (
        with_next_time(
            arrivals_df, ["connection_id"], "received_ts", "next_ts", block=5 * MINUTE
        )
        .groupBy("connection_id")
        .agg(
            F.min("received_at").alias("first_ms"),
            F.max("received_at").alias("last_ms"),
            *(F.sum(name).alias(name) for name in counts),
            F.max(gap_ms).alias("longest_silence_ms"),
        )
    )
