import io
import itertools
import zlib
from pathlib import Path

import numpy as np
import pytest
import zstandard

from tests.compare import assert_rows_equal, to_dicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    encode_with_reference_tokenizer,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tickloom.llm import storage
from tickloom.llm.planes import BitPlaneCodec
from tickloom.llm.queries import EXPORT_TOKENIZER, token_export
from tickloom.llm.token_files import read_token_files, write_token_files
from tickloom.llm.token_format import BlockLayout, TokenReader, TokenWriter
from tickloom.llm.tokenizer import TokenIds, get_tokenizer_path
from tickloom.session import defaults_applied

SMALL_BATCH_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
}


def expected_documents(rows):
    rows = sorted(rows, key=lambda row: row[0])
    encoded = encode_with_reference_tokenizer(
        EXPORT_TOKENIZER, (text for _, text in rows)
    )
    offsets = itertools.accumulate(map(len, encoded), initial=0)
    return [
        (row[0], start, len(ids), np.array(ids, "<u4").tobytes())
        for row, start, ids in zip(rows, offsets, encoded)
    ]


def build_token_file_bytes(ids, layout):
    stream = io.BytesIO()
    writer = TokenWriter(stream, layout)
    for doc_id, doc_tokens in enumerate(np.array_split(ids, 3)):
        writer.add([doc_id], TokenIds(doc_tokens, np.array([0, len(doc_tokens)])))
    writer.finish()
    return stream.getvalue()


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("largest", [0, 255, 256, 2**24 - 1, 2**32 - 1, 2**64 - 1])
@pytest.mark.parametrize("count", [1, 8, 1001])
def test_bit_plane_codec_round_trip(plane_bits, largest, count):
    values = np.random.default_rng(0).integers(
        0, largest, count, dtype=np.uint64, endpoint=True
    )
    values[0] = largest
    codec = BitPlaneCodec(plane_bits)
    assert codec.unpack(codec.pack(values), count).tolist() == values.tolist()


def test_codec_rejects_id_exceeding_width():
    with pytest.raises(ValueError, match="does not fit"):
        BitPlaneCodec().pack(np.array([70_000]), width=2)


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("count", [29, 30, 31])
def test_reads_any_range_using_chunk_index(plane_bits, count):
    ids = np.arange(count, dtype=np.uint32) * 2111
    reader = TokenReader(
        io.BytesIO(build_token_file_bytes(ids, BlockLayout(10, 2, plane_bits)))
    )
    for start, stop in itertools.combinations_with_replacement(range(count + 1), 2):
        assert reader.read(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(IndexError):
        reader.read(0, count + 1)


def test_corruption_is_detected_and_isolated_to_its_block():
    # The file is corrupted on purpose.
    content = bytearray(
        build_token_file_bytes(np.arange(300, dtype=np.uint32), BlockLayout(100, 2, 8))
    )
    content[40] ^= 1
    reader = TokenReader(io.BytesIO(content))
    assert reader.read(100, 300).tolist() == list(range(100, 300))
    with pytest.raises(zstandard.ZstdError):
        reader.read(0, 1)
    for length in (3, len(content) - 1):
        with pytest.raises(ValueError, match="not a complete"):
            TokenReader(io.BytesIO(content[:length]))


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_edge_case_rows_round_trip_across_multiple_files(spark, folder, plane_bits):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (-5, generate_text(1, 20_000)),
        (2**62, "last"),
        (3, "one"),
    ]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, [*rows, (None, "left out")]), "start", "ids", "file"
    )
    with defaults_applied(spark, SMALL_BATCH_CONF):
        manifest_df = write_token_files(
            documents_df,
            folder,
            get_tokenizer_path(EXPORT_TOKENIZER),
            block_ids=100,
            plane_bits=plane_bits,
            file_documents=2,
        )
    assert_rows_equal(read_token_files(spark, folder), expected_documents(rows))

    manifest_rows = to_dicts(manifest_df.orderBy("file"))
    assert len(manifest_rows) > 3
    file_sizes = {file.name: file.stat().st_size for file in Path(folder).glob("*.tok")}
    assert {row["file"]: row["n_bytes"] for row in manifest_rows} == file_sizes
    assert all(
        previous["last_doc_id"] <= current["first_doc_id"]
        for previous, current in itertools.pairwise(manifest_rows)
    )


def test_exports_empty_table_and_rejects_overwrite(spark, folder):
    assert write_token_files(
        create_documents_df(spark, []), folder, get_tokenizer_path(EXPORT_TOKENIZER)
    ).isEmpty()
    assert read_token_files(spark, folder).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(
            create_documents_df(spark, []), folder, get_tokenizer_path(EXPORT_TOKENIZER)
        )


def test_failed_write_leaves_existing_file_unchanged(tmp_path):
    uri = (tmp_path / "part.tok").as_uri()
    with storage.new_file(uri) as stream:
        stream.write(b"whole")
    with pytest.raises(ZeroDivisionError), storage.new_file(uri) as stream:
        stream.write(b"half")
        raise ZeroDivisionError
    assert (tmp_path / "part.tok").read_bytes() == b"whole"


def test_sample_export_matches_reference_tokenizer(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    assert_rows_equal(
        token_export(spark, sample_dir),
        [(*row[:3], zlib.crc32(row[3])) for row in expected_documents(rows)],
    )
