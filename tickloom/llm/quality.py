"""Scoring the quality of whole texts with a rule ensemble over their statistics.

The statistics and the fitted rules are column expressions, so scoring needs no shuffle and no Python.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    broadcast,
    col,
    concat_ws,
    explode_outer,
    get,
    greatest,
    length,
    lit,
    log1p,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from tickloom.llm.columns import make_temp_column_name, sanitize_text
from tickloom.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble

SAMPLE_SIZE = 30_000
MIN_SCORE = 0.3


def compute_text_statistics(text: Column) -> Column:
    """A struct of sizes and shares for a non-null text. A share of nothing is 0."""
    parts = struct(
        length(text).alias("characters"),
        regexp_extract_all(text, lit(r"\S+"), 0).alias("words"),
        array_remove(split(text, "\n"), "").alias("lines"),
        # Prose is mostly lower-case letters and spaces, so the other classes are counted in the little that is left.
        regexp_replace(text, r"[a-z\s\p{Ll}\p{Lo}\p{Lm}\p{M}]+", "").alias("marks"),
    )
    # Bound to a lambda's argument, the parts are computed once.
    return transform(array(parts), _build_statistics_struct)[0]


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    sample_size: int = SAMPLE_SIZE,
) -> RuleEnsemble:
    """Learn the 0/1 column `label` of `labels` from the `text` of the documents with the same `doc_id`.

    At most `sample_size` labelled documents are used, chosen by the hash of their id. Labels that are null, not 0 or 1,
    or without a document are ignored, and repeated rows count once. Without labels, every text scores one half.
    """
    marks = labels.filter(col(label).isin(0, 1)).select(
        "doc_id", col(label).cast("double").alias("label")
    )
    known = marks.join(documents.select("doc_id"), "doc_id", "left_semi").distinct()
    chosen = known.orderBy(xxhash64("doc_id"), "label").limit(sample_size)
    examples = documents.select("doc_id", "text").join(broadcast(chosen), "doc_id")
    measured = examples.select(
        "doc_id", "label", compute_text_statistics(sanitize_text()).alias("statistics")
    ).distinct()
    sample = (
        measured.orderBy(measured.columns)
        .limit(sample_size)
        .select("label", "statistics.*")
        .toArrow()
    )
    statistics = {name: sample[name].to_numpy() for name in sample.column_names[1:]}
    return fit_rule_ensemble(statistics, sample["label"].to_numpy())


def score_quality(
    documents: DataFrame, model: RuleEnsemble, name: str = "score"
) -> DataFrame:
    """Every row with the chance that its `text` is good, in the column `name`, which replaces one of that name.

    A null text scores as an empty one, and equal texts score the same.
    """
    statistics = make_temp_column_name(documents, f"{name}_statistics")
    # A generator's output is never inlined, so a later filter cannot make each rule measure the text again.
    measured = documents.withColumn(
        statistics, explode_outer(array(compute_text_statistics(sanitize_text())))
    )
    return measured.withColumn(name, model.probability(col(statistics))).drop(
        statistics
    )


def filter_by_quality(
    documents: DataFrame, model: RuleEnsemble, min_score: float = MIN_SCORE
) -> DataFrame:
    """The rows that score at least `min_score`, unchanged."""
    score = make_temp_column_name(documents, "score")
    return (
        score_quality(documents, model, score)
        .filter(col(score) >= min_score)
        .drop(score)
    )


def _build_statistics_struct(parts: Column) -> Column:
    characters = parts.characters
    words = size(parts.words)
    lines = size(parts.lines)

    def count(character_class: str) -> Column:
        return length(regexp_replace(parts.marks, f"[^{character_class}]+", ""))

    def per(amount: Column, total: Column) -> Column:
        return amount / greatest(total, lit(1))

    def size_of(strings: Column) -> Column:
        return octet_length(concat_ws("", strings))

    echoes = F.filter(
        parts.words, lambda word, place: word == get(parts.words, place - 1)
    )
    statistics = {
        "characters": characters,
        "words": words,
        "characters_per_word": per(characters, words),
        "words_per_line": per(words, lines),
        # The plain share of distinct words falls as a text gets longer. The ratio of the logarithms hardly does.
        "word_variety": log1p(size(array_distinct(parts.words)))
        / log1p(greatest(words, lit(1))),
        "echoed_word_share": per(size(echoes), words),
        "distinct_line_share": per(size(array_distinct(parts.lines)), lines),
        "distinct_line_text_share": per(
            size_of(array_distinct(parts.lines)), size_of(parts.lines)
        ),
        "plain_share": per(characters - length(parts.marks), characters),
        "capital_share": per(count(r"\p{Lu}"), characters),
        "digit_share": per(count(r"\p{N}"), characters),
        "symbols_per_word": per(count(r"\p{S}#%&*@/\\_"), words),
        "full_stops_per_word": per(count(".。"), words),
        "commas_per_word": per(count(",;:，、"), words),
        "exclamations_per_word": per(count("!?"), words),
    }
    return struct(
        *(value.cast("double").alias(name) for name, value in statistics.items())
    )
