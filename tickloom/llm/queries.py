"""Queries that run the operators on the tables in a data directory and return easily audited results.

The tables are `documents` (doc_id, text, lang), `labels` (doc_id, quality), `benchmark` (item_id, text) and
`embeddings` (vec_id, embedding). Each model excludes one fold of the documents from training, flagged as `held_out`,
so that it can be evaluated on unseen text.
"""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, lit, lower, lpad, sha2, size

from tickloom.llm import quality
from tickloom.llm.columns import in_fold
from tickloom.llm.decontamination import find_contamination
from tickloom.llm.kneser_ney import score_texts, train_ngram_model
from tickloom.llm.language import LanguageModel, identify_language, train_language_model
from tickloom.llm.neighbours import find_nearest_neighbours
from tickloom.llm.packing import pack_pieces, tokenize_into_pieces
from tickloom.llm.rule_ensemble import RuleEnsemble
from tickloom.llm.simhash import find_near_duplicate_groups
from tickloom.llm.token_files import read_token_files, write_token_files
from tickloom.llm.tokenizer import get_tokenizer_path
from tickloom.sources import files

PACKING_TOKENIZER = "word_bpe_49k.json"
EXPORT_TOKENIZER = "byte_bpe_50k.json"
# (held-out fold, number of folds) for each model.
QUALITY_FOLD = (0, 5)
NGRAM_FOLD = (2, 7)
LANGUAGE_FOLD = (2, 4)
BENCHMARK_OVERLAP_SQL = (
    resources.files(__package__)
    .joinpath("benchmark_overlap.sql")
    .read_text(encoding="utf-8")
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def fit_language_model_with_holdout(documents: DataFrame) -> LanguageModel:
    """Train the language identification model on the documents outside the held-out fold."""
    return train_language_model(documents.filter(~in_fold(*LANGUAGE_FOLD)))


def fit_quality_model_with_holdout(
    documents: DataFrame, labels: DataFrame
) -> RuleEnsemble:
    """Train the quality model on the labels outside the held-out fold."""
    return quality.train_quality_model(
        documents, labels.filter(~in_fold(*QUALITY_FOLD))
    )


def build_packing_plan(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence and offset of each document piece, with its token ids replaced by their CRC32 checksum."""
    pieces = tokenize_into_pieces(
        documents, get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the plan for packing the `documents` table into 2048-token sequences."""
    return build_packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the filtering threshold."""
    documents = read_table(spark, data_dir, "documents")
    scored = quality.score_quality(
        documents,
        fit_quality_model_with_holdout(
            documents, read_table(spark, data_dir, "labels")
        ),
    )
    predicted = (col("score") >= quality.MIN_SCORE).cast("int")
    return scored.select(
        "doc_id",
        in_fold(*QUALITY_FOLD).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def token_export(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as token files to the new directory `target`, and read them back with checksummed ids."""
    output_dir = target or files.new_work_folder(spark, "token_files")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        get_tokenizer_path(EXPORT_TOKENIZER, tokenizer_dir),
    )
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def perplexity_scores(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train a trigram model, save it to the new directory `target`, and score each document with it."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(*NGRAM_FOLD)
    model = train_ngram_model(
        documents.filter(~held_out),
        target or files.new_work_folder(spark, "ngram_model"),
    )
    return score_texts(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability."""
    documents = read_table(spark, data_dir, "documents")
    predictions = identify_language(
        documents, fit_language_model_with_holdout(documents)
    )
    return predictions.select(
        "doc_id", in_fold(*LANGUAGE_FOLD).alias("held_out"), "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark, with a count and hash of the matching item ids."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, every: int = 50
) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each vector whose id is divisible by `every`."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter(col("vec_id") % every == 0), embeddings
    )
