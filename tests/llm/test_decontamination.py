import hashlib
import random
import re

import pytest

from tests.compare import assert_rows_equal, run_duckdb_query
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_documents_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tickloom.llm.decontamination import (
    BROADCAST_BYTES,
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from tickloom.llm.queries import BENCHMARK_OVERLAP_SQL, benchmark_overlap

QUESTION = "which of the following rivers flows through more than three capitals on its way to the sea"


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def compute_reference_contamination(documents, items, ngram_size=13):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + ngram_size]), set()
            ).add(item_id)
    for doc_id, text in set(documents):
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if (ngram := tuple(words[start : start + size])) in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_ids)
        ), bool(hit_positions) and 20 * len(hit_positions) >= len(words)


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def run_contamination_check(spark, documents, items, **options):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, documents),
        "words",
        "hash",
        "start",
        "n_hit",
        "item_id",
    )
    result_df = find_contamination(
        docs_df, create_benchmark_df(spark, items), **options
    )
    return result_df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


@pytest.mark.parametrize(
    "broadcast_bytes", [BROADCAST_BYTES, 4000], ids=["one share", "several shares"]
)
def test_overlapping_ngrams_of_all_sizes_match_brute_force(spark, broadcast_bytes):
    rng = random.Random(0)

    def generate_random_text(max_words):
        words = rng.choices("aAbcdéÉ1", k=rng.randint(2, max_words))
        return "".join(word + rng.choice([" ", "_", ", ", "\n"]) for word in words)

    documents = [(n, generate_random_text(60)) for n in range(80)]
    items = [(n, generate_random_text(7)) for n in range(5, 25)]
    result_df = run_contamination_check(
        spark, documents, items, window_words=4, broadcast_bytes=broadcast_bytes
    )
    assert_rows_equal(
        result_df, list(compute_reference_contamination(documents, items, 4))
    )


def test_edge_case_documents_and_benchmark_items_match_brute_force(spark):
    long_text = f"{generate_text(1, 50_000)} {QUESTION.upper()}? " * 2
    documents = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, QUESTION),
        (21, QUESTION),
        (21, "other"),
        (None, "one"),
    ]
    items = [(1, QUESTION), (1, QUESTION), (10, QUESTION + " too")]
    items += [(2, None), (3, "?!"), (None, "One"), (4, "two words")]
    assert_rows_equal(
        run_contamination_check(spark, documents, items),
        list(compute_reference_contamination(documents, items)),
    )


def test_empty_tables_produce_no_matches(spark):
    assert_rows_equal(
        run_contamination_check(spark, [(1, "a b"), (2, None)], []),
        [(1, 2, 0, [], False), (2, 0, 0, [], False)],
    )
    assert run_contamination_check(spark, [], [(1, QUESTION)]).isEmpty()


def test_drops_documents_at_five_percent_overlap_threshold(spark):
    passage = " ".join(QUESTION.split()[:13])
    clean_rows = [
        (2, passage + " x" * 248),
        (3, " ".join(QUESTION.split()[:12])),
        (4, None),
        (1, "same id"),
        (1, "same id"),
    ]
    contaminated_rows = [(1, passage + " x" * 247), (None, QUESTION)]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, clean_rows + contaminated_rows),
        "found",
        "contaminated",
    )
    filtered_df = drop_contaminated(
        docs_df, create_benchmark_df(spark, [(1, QUESTION)])
    )
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(filtered_df.select("doc_id", "text"), clean_rows)


def test_removes_contaminated_spans_and_preserves_remaining_text(spark):
    cases = {
        f"  Start: {QUESTION.title()}?\nMiddle, {QUESTION}. End!": "  Start: Middle, End!",
        f"{QUESTION} {QUESTION}": "",
        "Nothing  here.": "Nothing  here.",
        None: None,
    }
    docs_df = with_conflicting_columns(
        create_documents_df(spark, enumerate(cases)), "spans", "found"
    )
    cleaned_df = remove_contaminated_spans(
        docs_df, create_benchmark_df(spark, [(1, QUESTION)])
    )
    assert cleaned_df.columns == docs_df.columns
    assert_rows_equal(
        cleaned_df.select("doc_id", "text"), list(enumerate(cases.values()))
    )


def test_sample_data_matches_brute_force(spark, larger_sample_dir):
    documents = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(larger_sample_dir, "documents")
    ]
    items = [
        (row["item_id"], row["text"])
        for row in read_sample_rows(larger_sample_dir, "benchmark")
    ]
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            is_contaminated,
        )
        for doc_id, n_words, n_hit, item_ids, is_contaminated in compute_reference_contamination(
            documents, items
        )
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(benchmark_overlap(spark, larger_sample_dir), expected)
    assert_rows_equal(
        run_duckdb_query(larger_sample_dir, BENCHMARK_OVERLAP_SQL), expected
    )
