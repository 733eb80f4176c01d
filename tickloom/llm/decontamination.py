"""Detect benchmark contamination in training documents and remove the matching spans or whole documents.

Texts are tokenized into words: runs of digits, letters and non-ASCII characters, with A-Z lowercased. The benchmark's
n-gram hashes are broadcast and joined map-side against every position of every document. Each match is then verified
word for word to rule out hash collisions. Only matches are shuffled, and no Python runs on the executors.

In all functions, a null text has no words and never matches, and a benchmark item without words yields no n-grams.
An item with a null id still matches but is omitted from `item_ids`. An empty benchmark matches nothing.
"""

import functools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tickloom.llm.columns import ascii_lower, make_temp_column_name, sanitize_text
from tickloom.sources.table import materialize

WINDOW_WORDS = 13
# A document is contaminated if at least 1/N of its words are covered by matches.
CONTAMINATION_THRESHOLD_DENOMINATOR = 20
BROADCAST_BYTES = 128 << 20

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
# Upper bounds on Spark's overhead per broadcast row and per string in that row's arrays.
_ROW_BYTES, _STRING_BYTES = 128, 16


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    threshold_denominator: int = CONTAMINATION_THRESHOLD_DENOMINATOR,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return contamination results per distinct (`doc_id`, `text`), including null ids. Other columns are ignored.

    An n-gram is `window_words` consecutive words of an item's `text`, or the whole text if it is shorter. The result
    has `doc_id`, `text_hash`, `n_words`, `spans` (merged [`start`, `stop`) word ranges covered by matches), `n_hit`
    (the number of words in those spans), `item_ids` (sorted strings) and `contaminated`.

    N-grams are hash-partitioned into shards of about `broadcast_bytes` at most. Each shard scans the documents once.
    """
    ngrams = materialize(
        _build_benchmark_ngrams(benchmark, window_words), "benchmark_windows"
    )
    strings = concat("words", "item_ids")
    row_bytes = (
        _ROW_BYTES
        + _STRING_BYTES * size(strings)
        + octet_length(concat_ws("", strings))
    )
    num_shards = math.ceil(
        (ngrams.select(F.sum(row_bytes)).first()[0] or 1) / broadcast_bytes
    )
    scans = [
        _find_ngram_matches(
            documents, ngrams.filter(pmod("hash", lit(num_shards)) == shard)
        )
        for shard in range(num_shards)
    ]
    # Materialize each scan so that the shards are not all broadcast at the same time.
    matches = functools.reduce(
        DataFrame.union, (materialize(scan, "benchmark_hits") for scan in scans)
    )

    # collect_set keeps these arrays bounded by the document's length, regardless of duplicate rows.
    matches_by_doc = matches.groupBy("doc_id", "text_hash", "n_words").agg(
        collect_set("span").alias("hits"), collect_set("item_ids").alias("item_lists")
    )
    span_bounds = matches_by_doc.withColumns(
        {"starts": sort_array("hits.start"), "stops": sort_array("hits.stop")}
    )
    merged = span_bounds.select(
        "doc_id",
        "text_hash",
        "n_words",
        _merge_spans(col("starts"), col("stops")).alias("spans"),
        sort_array(array_distinct(flatten("item_lists"))).alias("item_ids"),
    )
    n_hit = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda total, span: total + span.stop - span.start,
    )
    is_contaminated = (col("n_hit") > 0) & (
        col("n_hit") * threshold_denominator >= col("n_words")
    )
    return merged.withColumn("n_hit", n_hit).withColumn("contaminated", is_contaminated)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    threshold_denominator: int = CONTAMINATION_THRESHOLD_DENOMINATOR,
) -> DataFrame:
    """Drop contaminated rows. The remaining rows are unchanged, with all columns and duplicates preserved."""
    contaminated = find_contamination(
        documents, benchmark, window_words, threshold_denominator
    ).filter("contaminated")
    temp_col_name = make_temp_column_name(documents, "found")
    return _join_contamination_results(
        documents,
        contaminated.select("doc_id", "text_hash"),
        temp_col_name,
        "left_anti",
    )


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove matched words and their trailing separators from `text`, preserving all rows and other columns."""
    results = find_contamination(documents, benchmark, window_words).filter("n_hit > 0")
    temp_col_name = make_temp_column_name(documents, "found")
    joined = _join_contamination_results(
        documents,
        results.select("doc_id", "text_hash", "n_words", "spans"),
        temp_col_name,
        "left",
    )
    result_col = col(temp_col_name)
    # Segment 0 is the text before the first word; segment i + 1 is word i with its trailing separators.
    prefix = regexp_extract("text", f"^[{_SEPARATORS}]*", 0)
    segments = concat(
        array(prefix),
        regexp_extract_all("text", lit(f"{_WORD_PATTERN}[{_SEPARATORS}]*"), 0),
    )
    gap_starts = array_prepend(result_col.spans.stop, -1)
    gap_stops = array_append(result_col.spans.start, result_col.n_words.cast("int"))

    def concat_unmatched_segments(parts: Column) -> Column:
        gaps = zip_with(
            gap_starts,
            gap_stops,
            lambda start, stop: F.slice(parts, start + 2, stop - start),
        )
        return concat_ws("", flatten(gaps))

    # Bind the segments to a lambda argument so they are evaluated once rather than once per gap.
    cleaned_text = transform(array(segments), concat_unmatched_segments)[0]
    return joined.withColumn(
        "text", when(result_col.isNull(), col("text")).otherwise(cleaned_text)
    ).drop(temp_col_name)


def _extract_words() -> Column:
    return regexp_extract_all(ascii_lower(sanitize_text()), lit(_WORD_PATTERN), 0)


def _build_benchmark_ngrams(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct benchmark n-gram with its `words`, `hash` and the `item_ids` that contain it."""
    items = benchmark.select(
        col("item_id").cast("string"), _extract_words().alias("all_words")
    ).filter("size(all_words) > 0")
    starts = sequence(lit(1), greatest(size("all_words") - window_words + 1, lit(1)))
    ngrams = items.select("*", explode(starts).alias("start")).select(
        "item_id", F.slice("all_words", col("start"), window_words).alias("words")
    )
    return ngrams.groupBy("words", xxhash64("words").alias("hash")).agg(
        collect_set("item_id").alias("item_ids")
    )


def _find_ngram_matches(documents: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Return one row per verified match, plus a null-`span` placeholder for a document with no match at its first word.

    This runs in a single whole-stage codegen loop, so all positions share their document's word array.
    """
    tokenized = documents.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        _extract_words().alias("doc_words"),
    )
    positions = tokenized.select(
        "*", posexplode_outer("doc_words").alias("start", "word")
    )
    # Hash each position only at the lengths of the n-grams that start with its word.
    first_words = ngrams.select(
        col("words")[0].alias("word"), size("words").alias("width")
    ).distinct()
    candidates = positions.join(broadcast(first_words), "word", "left").withColumn(
        "candidate", F.slice("doc_words", col("start") + 1, col("width"))
    )
    joined = candidates.join(
        broadcast(ngrams), xxhash64("candidate") == col("hash"), "left"
    )
    is_match = col("candidate") == col("words")
    return joined.filter(is_match | (coalesce("start", lit(0)) == 0)).select(
        "doc_id",
        "text_hash",
        size("doc_words").cast("bigint").alias("n_words"),
        when(
            is_match, struct("start", (col("start") + size("words")).alias("stop"))
        ).alias("span"),
        when(is_match, col("item_ids")).alias("item_ids"),
    )


def _merge_spans(starts: Column, stops: Column) -> Column:
    """Merge intervals given their sorted starts and stops, splitting where a start exceeds the previous stop."""
    merged_starts = F.filter(
        starts, lambda start, i: coalesce(start > get(stops, i - 1), lit(True))
    )
    merged_stops = F.filter(
        stops, lambda stop, i: coalesce(get(starts, i + 1) > stop, lit(True))
    )
    return zip_with(
        merged_starts,
        merged_stops,
        lambda start, stop: struct(start.alias("start"), stop.alias("stop")),
    )


def _join_contamination_results(
    documents: DataFrame, results: DataFrame, col_name: str, how: str
) -> DataFrame:
    """Join contamination results to the documents as the struct column `col_name`.

    Materializing the results gives Spark their size, so it can broadcast small ones instead of shuffling the texts.
    """
    result_structs = materialize(results, "findings").select(
        struct("*").alias(col_name)
    )
    result_col = col(col_name)
    join_condition = result_col.doc_id.eqNullSafe(col("doc_id")) & (
        result_col.text_hash == xxhash64("text")
    )
    return documents.join(result_structs, join_condition, how)
