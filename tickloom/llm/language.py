"""Language identification using logistic regression on TF-IDF weighted character n-grams of the full text.

Document frequencies are computed over all training documents. The weights are fitted on a bounded sample that is
balanced across languages, and a held-out split of that sample is used to calibrate the probabilities.
"""

import functools
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    count,
    create_map,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tickloom.llm.columns import sanitize_text
from tickloom.llm.ftrl import Example, Ftrl, fit_temperature, softmax
from tickloom.llm.tasks import (
    ROW_BYTES,
    Batches,
    split_batches_by_text_size,
    map_batches,
    find_run_starts,
    make_package_importable,
    slice_texts_by_size,
)

UNDETERMINED = "und"
SAMPLE_SIZE = 6000
MAX_LANGUAGES = 256
MIN_SCORE = 0.5

_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 18
_NUM_FEATURES = 1 << _FEATURE_BITS
# Small enough that a row index and a feature index pack into 32 bits, and the working set fits in the CPU cache.
_BATCH_BYTES = ROW_BYTES << 12
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    `weights` has a row of zeros followed by one row per feature with nonzero weights after regularisation.
    `weight_row` maps each feature to its row.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    weight_row: np.ndarray
    weights: np.ndarray
    temperature: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        offsets, features, values = _compute_tf_idf(texts, self.idf)
        terms = self.weights.take(self.weight_row[features], axis=0) * values[:, None]
        return softmax(
            np.add.reduceat(terms, offsets[:-1], dtype=np.float64) / self.temperature
        )


def train_language_model(
    documents: DataFrame, sample_size: int = SAMPLE_SIZE, trainer: Ftrl = Ftrl()
) -> LanguageModel:
    """Train on rows with a non-null `lang` and a letter in `text`. If there are none, the model always predicts `und`.

    The weights are fitted on at most `sample_size` distinct full texts, sampled by hash so that neither row order
    nor duplicates bias the sample. Raises `ValueError` if `lang` has more than `MAX_LANGUAGES` distinct values.
    """
    labelled = documents.select("lang", sanitize_text().alias("text")).filter(
        col("lang").isNotNull() & _has_letter()
    )
    language_counts = labelled.groupBy("lang").agg(
        count("*").alias("rows"), approx_count_distinct("text").alias("texts")
    )
    count_rows = language_counts.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    if len(count_rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not count_rows:
        return LanguageModel((), *[np.empty(0)] * 3, temperature=1.0)

    languages = tuple(row.lang for row in count_rows)
    idf = _compute_idf(labelled, sum(row.rows for row in count_rows))
    sample = _sample_by_language(
        labelled, {row.lang: row.texts for row in count_rows}, sample_size
    )
    train_set, calibration_set = _split_train_calibration(
        _iter_training_examples(sample, idf, languages)
    )
    weights = trainer.fit(train_set, _NUM_FEATURES, len(languages))
    logits = np.array(
        [example.values @ weights[example.features] for example in calibration_set],
        dtype=np.float64,
    )
    temperature = fit_temperature(
        logits, np.array([example.label for example in calibration_set])
    )

    is_nonzero = weights.any(axis=1)
    pruned_weights = np.vstack([np.zeros_like(weights[:1]), weights[is_nonzero]])
    return LanguageModel(
        languages,
        idf,
        (np.cumsum(is_nonzero) * is_nonzero).astype(np.int32),
        pruned_weights,
        temperature,
    )


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its calibrated probability `score` to each row, overwriting columns of the same names.

    Only `text` is read. Texts that are null or contain no letters get `und` with score 0. Ties are broken by
    ascending language name.
    """
    prediction = _build_prediction_column(documents, model)
    return documents.withColumns(
        {"lang_pred": prediction.lang_pred, "score": prediction.score}
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: tuple[str, ...] | None = None,
) -> DataFrame:
    """Keep rows predicted to be in `languages` (default: all trained languages) with a score of at least `min_score`.

    Rows are returned unchanged. Texts without letters are always dropped; a model with no languages drops only those.
    """
    if not model.languages:
        return documents.filter(_has_letter())
    prediction = _build_prediction_column(documents, model)
    return documents.filter(
        prediction.lang_pred.isin(*languages or model.languages)
        & (prediction.score >= min_score)
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _build_prediction_column(documents: DataFrame, model: LanguageModel) -> Column:
    if not model.languages:
        return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    make_package_importable(documents.sparkSession)
    # Safe to broadcast: the model's size is bounded by the number of features and languages.
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return _predict(broadcast_model.value, texts)

    return predict(when(_has_letter(), sanitize_text()))


def _predict(model: LanguageModel, texts: pa.Array) -> pa.Array:
    is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
    texts = texts.fill_null("")
    probs = np.vstack(
        [
            model.probabilities(texts[rows])
            for rows in slice_texts_by_size(texts, _BATCH_BYTES)
        ]
    )
    predictions = np.where(
        is_valid, np.array(model.languages)[probs.argmax(axis=1)], UNDETERMINED
    )
    return pa.record_batch(
        {"lang_pred": predictions, "score": probs.max(axis=1) * is_valid}
    ).to_struct_array()


def _count_hashed_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count each text's hashed n-grams and return CSR arrays (offsets, features, counts). No row is empty."""
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), dtype="<u4")
    row_prefixes = np.repeat(
        np.arange(len(padded), dtype=np.uint32) << _FEATURE_BITS,
        [len(text) for text in padded],
    )
    hashes = np.ones(len(code_points) + 1, dtype=np.uint32)
    keys = []
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ (hashes[:-1] >> 15) ^ code_points[offset:]) * np.uint32(
            0x9E3779B1
        )
        keys.append(
            (row_prefixes[offset:] | hashes >> (32 - _FEATURE_BITS))[
                row_prefixes[offset:] == row_prefixes[: len(hashes)]
            ]
        )
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return (
        np.append(find_run_starts(keys >> _FEATURE_BITS), len(keys)),
        (keys % _NUM_FEATURES).astype(np.int32),
        counts,
    )


def _compute_tf_idf(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalized TF-IDF vectors as CSR arrays, using sublinear (logarithmic) term frequencies."""
    offsets, features, counts = _count_hashed_ngrams(texts)
    values = (1 + np.log(counts.astype(np.float32))) * idf[features]
    return (
        offsets,
        features,
        values
        / np.repeat(
            np.sqrt(np.add.reduceat(values**2, offsets[:-1])), np.diff(offsets)
        ),
    )


def _compute_idf(labelled: DataFrame, num_documents: int) -> np.ndarray:
    partial_counts = map_batches(
        labelled.select("text"),
        _count_document_frequencies,
        "feature bigint, documents bigint",
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_freqs = np.zeros(_NUM_FEATURES)
    doc_freqs[totals["feature"].to_numpy()] = totals["documents"].to_numpy()
    return (1 + np.log((1 + num_documents) / (1 + doc_freqs))).astype(np.float32)


def _count_document_frequencies(batches: Batches) -> Batches:
    doc_freqs = np.zeros(_NUM_FEATURES, dtype=np.int64)
    for batch in split_batches_by_text_size(batches, _BATCH_BYTES):
        np.add.at(doc_freqs, _count_hashed_ngrams(batch["text"])[1], 1)
    yield pa.record_batch(
        {"feature": np.flatnonzero(doc_freqs), "documents": doc_freqs[doc_freqs > 0]}
    )


def _sample_by_language(
    labelled: DataFrame, counts_by_language: dict[str, int], sample_size: int
) -> DataFrame:
    """Sample at most `sample_size` distinct rows, roughly balanced across languages and ordered by `draw`."""
    text_count = create_map(
        *(lit(item) for pair in counts_by_language.items() for item in pair)
    )[col("lang")]
    # `draw` estimates a text's hash rank within its language, so only about `sample_size` texts reach the shuffle.
    estimated_rank = (
        shiftrightunsigned(xxhash64("lang", "text"), 11) / 2.0**53 * text_count
    )
    sampled = labelled.withColumn("draw", estimated_rank).filter(
        col("draw") * len(counts_by_language) < sample_size
    )
    return sampled.distinct().orderBy("draw").limit(sample_size)


def _iter_training_examples(
    sample: DataFrame, idf: np.ndarray, languages: tuple[str, ...]
) -> Iterator[Example]:
    schema = "draw double, lang string, features array<int>, values array<float>"
    vectors = map_batches(sample, functools.partial(_vectorise, idf), schema).toArrow()
    for row in np.argsort(vectors["draw"].to_numpy()).tolist():
        _, language, features, values = (column[row] for column in vectors.columns)
        yield Example(
            features.values.to_numpy(),
            values.values.to_numpy(),
            languages.index(language.as_py()),
        )


def _split_train_calibration(
    examples: Iterable[Example],
) -> tuple[list[Example], list[Example]]:
    """Split into training and calibration sets, stratified so each language's first example goes to training."""
    label_counts = Counter()
    train_set = []
    calibration_set = []
    for example in examples:
        label_counts[example.label] += 1
        (
            train_set
            if label_counts[example.label] % _CALIBRATION_STRIDE
            else calibration_set
        ).append(example)
    return train_set, calibration_set


def _vectorise(idf: np.ndarray, batches: Batches) -> Batches:
    for batch in split_batches_by_text_size(batches, _BATCH_BYTES):
        offsets, *columns = _compute_tf_idf(batch["text"], idf)
        features, values = (
            pa.ListArray.from_arrays(offsets.astype(np.int32), column)
            for column in columns
        )
        yield pa.record_batch(
            {
                "draw": batch["draw"],
                "lang": batch["lang"],
                "features": features,
                "values": values,
            }
        )
