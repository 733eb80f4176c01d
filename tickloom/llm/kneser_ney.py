"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), for scoring texts by perplexity.

Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. They are left-padded with start
tokens to give the first words a context. Every n-gram of every training text is counted, with no pruning.

The model is a folder with one sharded hash map for the vocabulary and one per order. Each n-gram entry stores its
count, which for lower orders is the continuation count (the number of distinct preceding tokens). Lower-order entries
also store context statistics: the sum of the successors' counts, and how many successors have a count of 1, 2 and 3+.
Probabilities are interpolated from these at lookup time, so training needs only sums by key and no joins.
"""

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, octet_length
from xxhash import xxh3_64_intdigest

from tickloom.llm import storage
from tickloom.llm.columns import sanitize_text
from tickloom.llm.hash_arrays import (
    ShardedHashMap,
    ModelArrayStore,
    extend_hash,
    hash_rows,
    downcast_unsigned,
)
from tickloom.llm.tallies import Tally, run_tallies
from tickloom.llm.tasks import (
    Batches,
    split_batches_by_text_size,
    sizes_to_offsets,
    make_package_importable,
    slice_texts_by_size,
)
from tickloom.sources import files

NGRAM_ORDER = 3
# Bytes of text per shard, per counting batch and per scoring batch. Tuned for 400 MB of memory per worker.
SHARD_BYTES = 10 << 20
COUNT_BYTES = 8 << 20
SCORE_BYTES = 3 << 20

# Out-of-vocabulary words get id 0, the lookup result for any missing key. More frequent known words get lower ids.
_START, _FIRST_WORD = 1, 2
_DESCRIPTION, _WORDS = "model.json", "words"
# A word stores its id and count. A context stores the sum of its successors' counts, and how many are 1, 2 and 3+.
_WORD_VALUES, _CONTEXT_COUNTS = 2, 4
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_SCORE_FIELDS = (
    "n_tokens bigint",
    "n_known bigint",
    "base_score double",
    "score double",
)


@dataclass(frozen=True)
class NgramModel:
    """A trained model's storage location and global statistics.

    `tokens` and `types` are the total and distinct training token counts. `discounts` holds each order's discounts
    for counts of 1, 2 and 3+. `empty_context` holds the empty context's statistics, laid out as in an n-gram entry.
    """

    arrays: ModelArrayStore
    tokens: int
    types: int
    discounts: list[list[float]]
    empty_context: list[int]

    @property
    def order(self) -> int:
        return len(self.discounts)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NgramModel":
        metadata = files.read_json(spark, files.join(folder, _DESCRIPTION))
        arrays = ModelArrayStore(
            **metadata.pop("arrays") | {"folder": files.qualify_path(spark, folder)}
        )
        return cls(arrays, **metadata)


def train_ngram_model(
    documents: DataFrame,
    folder: str,
    order: int = NGRAM_ORDER,
    shard_bytes: int = SHARD_BYTES,
    batch_bytes: int = COUNT_BYTES,
) -> NgramModel:
    """Train a model on the `text` column and save it to `folder`, which must be new and accessible to all executors.

    Null texts are treated as empty, duplicate rows are counted each time, and other columns are ignored. With empty
    input, the vocabulary contains only the unknown token.

    One shard is created per `shard_bytes` of text, and each `batch_bytes` of text sends one block to every shard. Both
    settings bound task memory without affecting results. For a large corpus, raise them as far as memory allows.
    """
    spark = documents.sparkSession
    texts = documents.select(sanitize_text().alias("text"))
    text_bytes = texts.select(F.sum(octet_length("text") + 1)).first()[0] or 0
    num_shards = max(
        spark.sparkContext.defaultParallelism, math.ceil(text_bytes / shard_bytes)
    )
    arrays = ModelArrayStore(
        storage.require_empty_folder(spark, folder), uuid.uuid4().hex, num_shards
    )

    num_tokens, vocab_size = run_tallies(
        texts,
        partial(_count_words, batch_bytes),
        [partial(_write_vocabulary_shard, arrays)],
        num_shards,
    )
    count_ngrams = partial(
        _count_ngrams, arrays.opener(spark, _WORDS, _WORD_VALUES), order, batch_bytes
    )
    steps = [
        partial(_write_ngram_shard, arrays, length) for length in range(order, 0, -1)
    ]
    stats_by_order = np.reshape(
        run_tallies(texts, count_ngrams, steps, num_shards), (order, -1)
    )[::-1].tolist()

    total, num_unigrams, n1, n2, *_ = stats_by_order[0]
    discounts = [_estimate_discounts(stats[2:]) for stats in stats_by_order]
    model = NgramModel(
        arrays,
        num_tokens,
        vocab_size,
        discounts,
        [total, n1, n2, num_unigrams - n1 - n2],
    )
    files.write_json(spark, files.join(folder, _DESCRIPTION), asdict(model))
    return model


def score_texts(
    documents: DataFrame,
    model: NgramModel,
    copy_model: bool = False,
    batch_bytes: int = SCORE_BYTES,
) -> DataFrame:
    """Add score columns for each row's full `text`, overwriting columns of the same names. Requires no shuffle.

    `n_tokens` is the token count and `n_known` the in-vocabulary token count. `score` is the log10 probability,
    `perplexity` the inverse probability per token, and `base_score` the log10 probability under an add-one smoothed
    unigram baseline. A null text is treated as empty and contains only the end token.

    Set `copy_model` to copy the model to each executor if its mounted folder is slow. Each `batch_bytes` of text
    accesses every shard once, so use larger batches for models with thousands of shards.
    """
    spark = documents.sparkSession
    make_package_importable(spark)
    lower_order_widths = {
        _ngram_map_name(length): 1 + _CONTEXT_COUNTS for length in range(1, model.order)
    }
    widths = {
        _WORDS: _WORD_VALUES,
        **lower_order_widths,
        _ngram_map_name(model.order): 1,
    }
    openers = [
        model.arrays.opener(spark, map_name, width, copy_model)
        for map_name, width in widths.items()
    ]

    @arrow_udf(", ".join(_SCORE_FIELDS))
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary, *ngram_maps = (open_map() for open_map in openers)
        for texts in batches:
            chunks = (texts[rows] for rows in slice_texts_by_size(texts, batch_bytes))
            yield pa.concat_arrays(
                [_score(model, vocabulary, ngram_maps, chunk) for chunk in chunks]
            )

    scores = score(sanitize_text())
    scored = documents.withColumns(
        {name: scores[name] for name, _ in map(str.split, _SCORE_FIELDS)}
    )
    return scored.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def _ngram_map_name(length: int) -> str:
    return f"{length}-grams"


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, each token's index into those hashes, and the token count per text."""
    # Append a space so each text splits into its words plus an empty string, which serves as the end token.
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts)).cast(pa.string())
    tokens = pc.ascii_split_whitespace(
        pc.ascii_ltrim_whitespace(pc.binary_join_element_wise(trimmed, "", " "))
    )
    encoded = tokens.flatten().dictionary_encode()
    words = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words)
    )
    return hashes, encoded.indices.to_numpy(), tokens.value_lengths().to_numpy()


def _pad_with_start_tokens(
    word_ids: np.ndarray, tokens: np.ndarray, lengths: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Left-pad each text with `order - 1` start tokens.

    Return the word ids with the start id appended, the padded tokens, and the new positions of the original tokens.
    """
    padded = np.insert(
        tokens, np.repeat(sizes_to_offsets(lengths)[:-1], order - 1), len(word_ids)
    )
    return (
        downcast_unsigned(np.append(word_ids, _START)),
        padded,
        np.flatnonzero(padded != len(word_ids)),
    )


def _count_words(batch_bytes: int, batches: Batches) -> Iterator[Tally]:
    for batch in split_batches_by_text_size(batches, batch_bytes):
        hashes, tokens, _ = _tokenize(batch["text"])
        yield Tally.of([hashes], [downcast_unsigned(np.bincount(tokens))])


def _write_vocabulary_shard(
    arrays: ModelArrayStore, shard: int, words: Tally
) -> tuple[Sequence[int], None]:
    """Write a vocabulary shard.

    Ids are assigned by descending count and interleaved across shards, so that frequent ids compress well.
    """
    (counts,) = words.counts or [np.empty(0, dtype=np.uint8)]
    ids = np.empty(len(counts), dtype=np.uint64)
    ids[np.argsort(counts, kind="stable")[::-1]] = (
        _FIRST_WORD + shard + arrays.shards * np.arange(len(counts))
    )
    arrays.write(_WORDS, shard, words.hashes, [ids, counts], whole_keys=True)
    return [counts.sum(), len(counts)], None


def _count_ngrams(
    open_words: Callable[[], ShardedHashMap],
    order: int,
    batch_bytes: int,
    batches: Batches,
) -> Iterator[Tally]:
    vocabulary = open_words()
    for batch in split_batches_by_text_size(batches, batch_bytes):
        hashes, tokens, lengths = _tokenize(batch["text"])
        word_ids, padded, positions = _pad_with_start_tokens(
            vocabulary.look_up(hash_rows([hashes]))[:, 0], tokens, lengths, order
        )
        ids = word_ids[padded]
        yield Tally.of(
            [ids[positions - lag] for lag in reversed(range(order))],
            [np.ones(len(positions), dtype=np.uint8)],
        )


def _write_ngram_shard(
    arrays: ModelArrayStore, length: int, shard: int, ngrams: Tally
) -> tuple[Sequence[int], Tally | None]:
    """Write one n-gram shard and return its statistics, plus suffix and context counts for the next lower order.

    The statistics are the sum of the counts, the number of positive counts, and the counts of counts for 1 to 4.
    """
    columns = ngrams.counts or [np.empty(0, dtype=np.uint8)]
    arrays.write(_ngram_map_name(length), shard, ngrams.hashes, columns)
    # An entry made up entirely of start tokens occurs only as a context.
    is_observed = columns[0] > 0
    counts = columns[0][is_observed]
    words = [column[is_observed] for column in ngrams.keys]
    stats = [
        counts.sum(),
        len(counts),
        *(np.count_nonzero(counts == count) for count in (1, 2, 3, 4)),
    ]
    if len(words) < 2:
        return stats, None
    zeros = np.zeros(len(counts), dtype=np.uint8)
    suffix_columns = [*words[1:], zeros + 1, *[zeros] * _CONTEXT_COUNTS]
    context_columns = [*words[:-1], zeros, counts, counts == 1, counts == 2, counts > 2]
    combined = [np.concatenate(pair) for pair in zip(suffix_columns, context_columns)]
    return stats, Tally.of(combined[: length - 1], combined[length - 1 :])


def _estimate_discounts(counts_of_counts: Sequence[int]) -> list[float]:
    """Estimate the three discounts from the number of n-grams with counts 1 to 4.

    Fall back to fixed discounts if any of those numbers is zero or any estimate is not positive.
    """
    if all(counts_of_counts):
        ratio = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
        discounts = [
            count
            - (count + 1)
            * ratio
            * counts_of_counts[count]
            / counts_of_counts[count - 1]
            for count in (1, 2, 3)
        ]
        if min(discounts) > 0:
            return discounts
    return list(_FALLBACK_DISCOUNTS)


def _score(
    model: NgramModel,
    vocabulary: ShardedHashMap,
    ngram_maps: Sequence[ShardedHashMap],
    texts: pa.Array,
) -> pa.Array:
    hashes, tokens, lengths = _tokenize(texts)
    word_ids, word_counts = vocabulary.look_up(hash_rows([hashes])).T
    word_ids, padded, positions = _pad_with_start_tokens(
        word_ids, tokens, lengths, model.order
    )
    ids = word_ids[padded]

    probs = np.full(len(ids), 1 / (model.types + 1))
    ngram_hashes = np.zeros(len(ids), dtype=np.uint64)
    context_stats = np.array([model.empty_context])
    for ngram_map, discounts in zip(ngram_maps, model.discounts):
        ngram_hashes = extend_hash(np.roll(ngram_hashes, 1), ids)
        # Unigrams are looked up once for each distinct word.
        is_unigram = ngram_map is ngram_maps[0]
        entries = (
            ngram_map.look_up(hash_rows([word_ids])).take(padded, axis=0)
            if is_unigram
            else ngram_map.look_up(ngram_hashes)
        )
        discounted_counts = (
            entries[:, 0] - np.array([0, *discounts])[np.minimum(entries[:, 0], 3)]
        )
        # An n-gram's context is the (n-1)-gram that ends one token earlier.
        total = np.roll(context_stats[:, 0], 1)
        backoff_mass = np.roll(context_stats[:, 1:] @ np.array(discounts), 1)
        probs = np.where(
            total > 0,
            (discounted_counts + backoff_mass * probs) / np.maximum(total, 1),
            probs,
        )
        context_stats = entries[:, 1:]

    starts = sizes_to_offsets(lengths)[:-1]
    base_log_probs = np.log10((word_counts + 1) / (model.tokens + model.types + 1))
    columns = {
        "n_tokens": lengths.astype(np.int64),
        "n_known": np.add.reduceat((word_counts > 0)[tokens], starts, dtype=np.int64),
        "base_score": np.add.reduceat(base_log_probs[tokens], starts),
        "score": np.add.reduceat(np.log10(probs[positions]), starts),
    }
    return pa.record_batch(columns).to_struct_array()
