from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.compare import assert_rows_equal, to_tuples
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tickloom.sources.table import materialize

PASSAGE = generate_text(900, 30)
CLEAN_ROWS = [
    (n, generate_text(n, 60 + 3 * n, language), language)
    for n, language in enumerate(["en", "de"] * 40)
]
CLEAN_ROWS += [(90, generate_text(90, 4000), "en"), (91, generate_text(91), None)]
# Deliberately invalid or duplicated documents, keyed by the stage that should drop them.
BAD_ROWS_BY_STAGE = {
    "language_id": [(100, None, "en"), (101, "", None), (102, "12345 67890", "de")],
    "quality_classifier": [
        (n, generate_text(n).upper().replace(" ", "!! "), "en") for n in range(200, 230)
    ],
    "simhash_near_dedup": [
        (300, CLEAN_ROWS[5][1], "de"),
        (301, generate_text(90, 4000) + " again", "en"),
        CLEAN_ROWS[7],
        (None, generate_text(92), "en"),
    ],
    "benchmark_decontamination": [(400, f"{generate_text(400)} {PASSAGE}", "en")],
}
ALL_ROWS = CLEAN_ROWS + [row for rows in BAD_ROWS_BY_STAGE.values() for row in rows]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        {"doc_id": row[0], "quality": int(row in CLEAN_ROWS)}
        for row in CLEAN_ROWS + BAD_ROWS_BY_STAGE["quality_classifier"]
    ]
    tables = {
        "documents": create_documents_df(spark, ALL_ROWS).toArrow(),
        "labels": pa.Table.from_pylist(labels),
        "benchmark": pa.table({"item_id": [1], "text": [PASSAGE]}),
    }
    for name, table in tables.items():
        pq.write_table(table, Path(data_dir, f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_drops_only_its_expected_rows(spark, corpus_dir):
    conflicting_columns = (
        "score",
        "lang_pred",
        "fingerprint",
        "component_id",
        "contaminated",
        "length",
    )
    docs_df = with_conflicting_columns(
        create_documents_df(spark, ALL_ROWS), *conflicting_columns
    )
    remaining_rows = list(ALL_ROWS)
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus_dir), name)
        for row in BAD_ROWS_BY_STAGE[name]:
            remaining_rows.remove(row)
        assert docs_df.columns == columns
        assert_rows_equal(
            docs_df,
            [
                (*row, *["mine"] * (len(conflicting_columns) + 1))
                for row in remaining_rows
            ],
        )


def test_full_pipeline_packs_only_clean_documents(spark, corpus_dir):
    packed_df = corpus_pipeline.run(spark, corpus_dir).filter("piece = 0")
    assert sorted(to_tuples(packed_df.select("doc_id"))) == [
        (row[0],) for row in CLEAN_ROWS
    ]


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_returns_no_rows(spark, corpus_dir, stage):
    assert stage(spark, create_documents_df(spark, []), corpus_dir).isEmpty()
