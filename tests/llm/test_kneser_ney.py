import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.compare import assert_rows_equal, to_dicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_documents_df,
    get_executed_plan,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tickloom.llm import tallies
from tickloom.llm.hash_arrays import (
    ShardedHashMap,
    group_by_shard,
    hash_rows,
    write_shard,
)
from tickloom.llm.kneser_ney import NgramModel, score_texts, train_ngram_model
from tickloom.llm.queries import perplexity_scores

START, END = object(), object()
SCORE_COLUMNS = ("n_tokens", "n_known", "base_score", "score")


def tokenize(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text)), END]


class ReferenceNgramModel:
    """Dictionary-based reference implementation of the Kneser-Ney model that scores one token at a time."""

    def __init__(self, texts, order):
        self.order = order
        self.unigrams = Counter(token for text in texts for token in tokenize(text))
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            self.discounts[length] = self.estimate_discounts(Counter(counts.values()))
            counts = Counter(ngram[1:] for ngram in counts)
        self.totals = {
            context: sum(next_counts.values())
            for context, next_counts in self.followers.items()
        }
        self.spared = {
            context: sum(
                self.discounts[len(context) + 1][min(count, 3)]
                for count in next_counts.values()
            )
            for context, next_counts in self.followers.items()
        }

    @staticmethod
    def estimate_discounts(n):
        if n[1] and n[2] and n[3] and n[4]:
            y = n[1] / (n[1] + 2 * n[2])
            estimates = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(estimates) > 0:
                return [0, *estimates]
        return [0, 0.5, 1.0, 1.5]

    def ngrams(self, text):
        padded = [START] * (self.order - 1) + tokenize(text)
        return zip(*(padded[offset:] for offset in range(self.order)))

    def probability(self, context, token):
        lower_order_prob = (
            self.probability(context[1:], token)
            if context
            else 1 / (len(self.unigrams) + 1)
        )
        if context not in self.totals:
            return lower_order_prob
        count = self.followers[context].get(token, 0)
        discounted_count = count - self.discounts[len(context) + 1][min(count, 3)]
        return (
            discounted_count + self.spared[context] * lower_order_prob
        ) / self.totals[context]

    def scores(self, text):
        counts = [self.unigrams[token] for token in tokenize(text)]
        smoothed_total = self.unigrams.total() + len(self.unigrams) + 1
        score = sum(
            math.log10(self.probability(ngram[:-1], ngram[-1]))
            for ngram in self.ngrams(text)
        )
        return (
            len(counts),
            sum(map(bool, counts)),
            sum(math.log10((count + 1) / smoothed_total) for count in counts),
            score,
        )


@pytest.mark.parametrize("whole_keys", [False, True])
@pytest.mark.parametrize("count", [0, 3, 5000])
def test_sharded_hash_map_returns_stored_values_and_zeros_for_missing_keys(
    tmp_path, whole_keys, count
):
    keys = np.arange(count)
    hashes = hash_rows([keys])
    rows_by_shard = dict(group_by_shard(hashes, 5))
    for shard in range(5):
        rows = np.array(
            sorted(rows_by_shard.get(shard, []), key=hashes.__getitem__), dtype=np.int64
        )
        write_shard(
            tmp_path.as_uri(),
            shard,
            5,
            hashes[rows],
            [rows + 2**40, rows % 3],
            whole_keys,
        )
    values = ShardedHashMap(str(tmp_path), 5, 2).look_up(
        hash_rows([np.arange(count + 100)])
    )
    assert (
        values.tolist()
        == [[key + 2**40, key % 3] for key in range(count)] + [[0, 0]] * 100
    )


def test_tally_sums_by_key_when_hashes_differ_only_in_low_bits(monkeypatch):
    monkeypatch.setattr(tallies, "hash_rows", lambda columns: columns[0])
    keys = np.array([2**63 + 1, 2**63, 5, 2**63 + 1, 2**63, 4], dtype=np.uint64)
    tally = tallies.Tally.of([keys], [np.array([200, 1, 7, 200, 2, 9], dtype=np.uint8)])
    assert tally.keys[0].tolist() == [4, 5, 2**63, 2**63 + 1] and tally.counts[
        0
    ].tolist() == [9, 7, 3, 400]


def test_reference_model_probabilities_sum_to_one_for_any_context():
    model = ReferenceNgramModel([generate_text(seed) for seed in range(40)], 3)
    for context in [
        (START, START),
        tuple(tokenize(generate_text(0))[:2]),
        ("unseen", "th"),
        ("unseen", "too"),
    ]:
        assert sum(
            model.probability(context, token) for token in [*model.unigrams, "unseen"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_edge_case_scores_match_reference_model(spark, folder, order):
    train_texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000),
        "one",
        "one",
        "the " * 400,
        *(generate_text(seed) for seed in range(30)),
    ]
    texts = [*train_texts, generate_text(99), "wholly unseen words", "one Two"]
    size_options = {"shard_bytes": 40_000, "batch_bytes": 3000}
    model = train_ngram_model(
        create_documents_df(spark, enumerate(train_texts)),
        folder,
        order,
        **size_options,
    )
    assert NgramModel.load(spark, folder) == model

    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*enumerate(texts), (None, "one")]), "score", "keys"
    )
    scored_df = score_texts(docs_df, model, batch_bytes=3000)
    reference = ReferenceNgramModel(train_texts, order)
    expected = [
        (doc_id, "mine", *reference.scores(text))
        for doc_id, text in [*enumerate(texts), (None, "one")]
    ]
    assert_rows_equal(scored_df.select("doc_id", "keys", *SCORE_COLUMNS), expected)
    assert get_executed_plan(scored_df).count("ArrowEvalPython") == 1


def test_model_trained_on_empty_corpus_treats_all_tokens_as_unknown(spark, folder):
    model = train_ngram_model(create_documents_df(spark, []), folder)
    assert_rows_equal(
        score_texts(create_documents_df(spark, [(1, "a b")]), model).select(
            *SCORE_COLUMNS
        ),
        [(3, 0, 0.0, 0.0)],
    )
    assert score_texts(create_documents_df(spark, []), model).isEmpty()


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark, folder):
    rng = random.Random(0)
    phrases = [generate_text(seed, 5) for seed in range(20)]
    *train_texts, held_out_text = (
        " ".join(rng.choices(phrases, k=12)) for _ in range(60)
    )
    shuffled_text = " ".join(rng.sample(held_out_text.split(), 60))
    model = train_ngram_model(
        create_documents_df(spark, enumerate(train_texts)), folder
    )
    scored_df = score_texts(
        create_documents_df(spark, enumerate([held_out_text, shuffled_text])),
        model,
        copy_model=True,
    )
    original_row, shuffled_row = to_dicts(scored_df.orderBy("doc_id"))
    assert original_row["base_score"] == pytest.approx(shuffled_row["base_score"])
    assert 10 * original_row["perplexity"] < shuffled_row["perplexity"]


def test_sample_data_scores_match_reference_model(spark, sample_dir):
    rows = [
        (row["doc_id"], zlib.crc32(str(row["doc_id"]).encode()) % 7 == 2, row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    reference = ReferenceNgramModel(
        [text for _, held_out, text in rows if not held_out], 3
    )
    scored_df = perplexity_scores(spark, sample_dir)
    expected = [
        (doc_id, held_out, reference.unigrams.total(), *reference.scores(text))
        for doc_id, held_out, text in rows
    ]
    assert_rows_equal(
        scored_df.select("doc_id", "held_out", "train_tokens", *SCORE_COLUMNS), expected
    )
    assert (
        scored_df.filter("held_out")
        .selectExpr("sum(score) > sum(base_score)")
        .first()[0]
    )
