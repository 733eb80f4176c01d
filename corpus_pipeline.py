"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory, which also contains the
`labels` and `benchmark` tables. Every stage except the last is a pure row filter: retained rows are unchanged,
including any extra columns, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm.decontamination import drop_contaminated
from tickloom.llm.language import filter_by_language
from tickloom.llm.quality import filter_by_quality
from tickloom.llm.queries import (
    fit_language_model_with_holdout,
    build_packing_plan,
    fit_quality_model_with_holdout,
    read_table,
)
from tickloom.llm.simhash import drop_near_duplicates
from tickloom.sources.table import materialize


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified, with probability above 0.5, as one of the languages in the `lang` column.

    A null `lang` alone does not drop a row. Rows whose text is null or has no letters are dropped. If no row has a
    language label, all rows are dropped.
    """
    return filter_by_language(docs, fit_language_model_with_holdout(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents accepted by the quality classifier trained on `labels`.

    All documents are kept if none is labelled. Null text is treated as empty.
    """
    return filter_by_quality(
        docs, fit_quality_model_with_holdout(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one row with the lowest id per SimHash group.

    Null and blank texts form a single group. Rows with a null id are dropped.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the benchmark. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a 2048-token sequence. Null or empty text is encoded as just the EOS token."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", filter_language),
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
