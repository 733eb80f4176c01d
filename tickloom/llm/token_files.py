"""Write and read a corpus as token files sorted by document id. File I/O runs on the executors.

The folder's `manifest` lists the files in order. Spark commits it last, so it also serves as a completion marker.
"""

import itertools
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tickloom.llm import storage
from tickloom.llm.columns import sanitize_text
from tickloom.llm.planes import bytes_needed
from tickloom.llm.tasks import (
    Batches,
    split_batches_by_text_size,
    map_batches,
    sizes_to_offsets,
    slice_by_size,
)
from tickloom.llm.token_format import BlockLayout, TokenReader, TokenWriter
from tickloom.llm.tokenizer import BATCH_BYTES, TokenIds, load_tokenizer
from tickloom.sources import files

_MANIFEST_DIR = "manifest"
_FILE_STATS_SCHEMA = "file string, first_doc_id bigint, last_doc_id bigint, n_documents bigint, n_tokens bigint, n_bytes bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_READ_BATCH_TOKENS = 1 << 21


def write_token_files(
    documents_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    block_ids: int = 1 << 16,
    plane_bits: int = 8,
    file_documents: int = 500_000,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, write the token ids to a new `folder` and return the manifest.

    The manifest has one row per file, where `start` is the file's global token offset. A task rolls over to a new
    file after about `file_documents` documents. A null or empty text is encoded as just `end_id`. Rows with a
    duplicate `doc_id` are all written, ordered by text hash; rows with a null `doc_id` cannot be ordered and are
    dropped. Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = documents_df.sparkSession
    folder = storage.require_empty_folder(spark, folder)
    max_token_id = max(load_tokenizer(tokenizer_path).vocabulary_size - 1, end_id)
    layout = BlockLayout(block_ids, bytes_needed(max_token_id), plane_bits)
    texts_df = documents_df.select(
        col("doc_id").cast("bigint"), sanitize_text().alias("text")
    ).dropna(subset="doc_id")
    # Sort before tokenizing. Otherwise, the range partitioner's sampling pass would tokenize everything a second time.
    sort_keys = (col("doc_id"), xxhash64("text"))
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    write_partition = partial(
        _write_files, folder, tokenizer_path, end_id, layout, file_documents
    )
    file_stats_df = map_batches(sorted_df, write_partition, _FILE_STATS_SCHEMA)
    # An unpartitioned window is safe here because there is only one row per file.
    manifest_df = file_stats_df.withColumn(
        "start", F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    )
    manifest_df.write.parquet(files.join(folder, _MANIFEST_DIR))
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(files.join(folder, _MANIFEST_DIR))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents in `folder` as `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers and includes the end-of-document token.
    """
    files_df = read_manifest(spark, folder).select("file", "start")
    partitioned_df = files_df.repartitionByRange(max(1, files_df.count()), "file")
    return map_batches(
        partitioned_df,
        partial(_read_files, files.qualify_path(spark, folder)),
        _DOCUMENT_SCHEMA,
    )


def _write_files(
    folder: str,
    tokenizer_path: str,
    end_id: int,
    layout: BlockLayout,
    file_documents: int,
    batches: Batches,
) -> Batches:
    batch_iter = split_batches_by_text_size(batches, BATCH_BYTES)
    for file_index, first_batch in enumerate(batch_iter):
        file_name = f"part-{TaskContext.get().partitionId():08d}-{file_index:05d}.tok"
        with storage.new_file(files.join(folder, file_name)) as stream:
            writer = TokenWriter(stream, layout)
            for batch in itertools.chain([first_batch], batch_iter):
                tokens = load_tokenizer(tokenizer_path).encode(batch["text"])
                writer.add(batch["doc_id"].to_pylist(), tokens.ended_by(end_id))
                if len(writer.doc_ids) >= file_documents:
                    break
            writer.finish()
            file_stats = {
                "file": file_name,
                "first_doc_id": writer.doc_ids[0],
                "last_doc_id": writer.doc_ids[-1],
                "n_documents": len(writer.doc_ids),
                "n_tokens": writer.n_tokens,
                "n_bytes": stream.tell(),
            }
        yield pa.RecordBatch.from_pylist([file_stats])


def _read_files(folder: str, batches: Batches) -> Batches:
    for manifest_row in itertools.chain.from_iterable(
        batch.to_pylist() for batch in batches
    ):
        with storage.open_file(files.join(folder, manifest_row["file"])) as stream:
            reader = TokenReader(stream)
            doc_offsets = sizes_to_offsets(reader.lengths)
            for row_slice in slice_by_size(reader.lengths, _READ_BATCH_TOKENS):
                offsets = doc_offsets[row_slice.start : row_slice.stop + 1]
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[row_slice],
                        "start": manifest_row["start"] + offsets[:-1],
                        "n_tokens": reader.lengths[row_slice],
                        "ids": TokenIds(
                            reader.read(offsets[0], offsets[-1]), offsets - offsets[0]
                        ).to_binary(),
                    }
                )
