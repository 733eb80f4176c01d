import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import desc, expr, lit, struct, when

from tests.compare import assert_rows_equal, to_dicts, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)
from tickloom.llm.columns import in_fold
from tickloom.llm.quality import (
    filter_by_quality,
    score_quality,
    compute_text_statistics,
    train_quality_model,
)
from tickloom.llm.queries import (
    QUALITY_FOLD,
    fit_quality_model_with_holdout,
    quality_scores,
    read_table,
)
from tickloom.llm.rule_ensemble import fit_rule_ensemble


def generate_low_quality_text(seed):
    """Generate deliberately low-quality text: uppercase with exclamation marks, or a single repeated word."""
    return (
        generate_text(seed).upper().replace(" ", "!! ")
        if seed % 2
        else f"{generate_text(seed, 1)} " * 80
    )


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def labelled(spark):
    documents_df = create_documents_df(
        spark,
        [
            (n, generate_text(n, 40 + n) if n % 3 else generate_low_quality_text(n))
            for n in range(150)
        ],
    )
    invalid_labels = [(1, None), (None, 1), (2, 7), (999, 0), (4, 1)]
    return documents_df, create_labels_df(
        spark, [(n, int(n % 3 > 0)) for n in range(150)] + invalid_labels
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_quality_model(*labelled)


def test_text_statistics_match_hand_computed_values(spark):
    actual = (
        spark.range(1)
        .select(compute_text_statistics(lit("Ab, ab.\n\nÉ 12$ !!\nAb, ab.")))
        .first()[0]
        .asDict()
    )
    assert actual == pytest.approx(
        {
            "characters": 25,
            "words": 7,
            "characters_per_word": 25 / 7,
            "words_per_line": 7 / 3,
            "word_variety": np.log(6) / np.log(8),
            "echoed_word_share": 0,
            "distinct_line_share": 2 / 3,
            "distinct_line_text_share": 16 / 23,
            "plain_share": 13 / 25,
            "capital_share": 3 / 25,
            "digit_share": 2 / 25,
            "symbols_per_word": 1 / 7,
            "full_stops_per_word": 2 / 7,
            "commas_per_word": 2 / 7,
            "exclamations_per_word": 2 / 7,
        }
    )
    assert (
        spark.range(1)
        .select(compute_text_statistics(lit("a a a b")))
        .first()[0]
        .echoed_word_share
        == 0.5
    )


def test_ensemble_learns_conjunction_and_compiles_to_matching_probabilities(spark):
    features = dict(
        zip(["x", "y", "noise"], np.random.default_rng(0).random((3, 3000)))
    )
    labels = ((features["x"] > 0.6) & (features["y"] <= 0.3)).astype(float)
    ensemble = fit_rule_ensemble(features, labels, penalty=0.003)
    assert 1 <= len(ensemble.weights) <= 8 and "x > 0." in str(ensemble)
    assert not fit_rule_ensemble(features, labels, penalty=1).weights

    margin = ensemble.intercept + sum(
        weight * np.all([condition.holds(features) for condition in rule], axis=0)
        for rule, weight in ensemble.weights.items()
    )
    probabilities_df = spark.createDataFrame(pa.table(features)).select(
        ensemble.probability(struct("*"))
    )
    assert [
        probability for (probability,) in to_tuples(probabilities_df)
    ] == pytest.approx(1 / (1 + np.exp(-margin)))
    assert np.mean((margin > 0) == labels) > 0.99


def test_scores_edge_case_texts_and_treats_null_as_empty(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, generate_text(1, 100_000)), (3, "one")]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, rows), "score", "score_statistics", "words"
    )
    scored_rows = to_dicts(score_quality(documents_df, model))
    assert len(scored_rows) == len(rows)
    assert all(
        0 <= row["score"] <= 1 and row["score_statistics"] == "mine"
        for row in scored_rows
    )
    assert len({row["score"] for row in scored_rows if not row["text"]}) == 1


def test_filter_preserves_high_quality_rows_and_computes_statistics_once(spark, model):
    high_quality_rows = [
        (1, generate_text(500)),
        (1, generate_text(500)),
        (None, generate_text(501)),
    ]
    documents_df = create_documents_df(
        spark,
        [
            *high_quality_rows,
            (2, generate_low_quality_text(502)),
            (3, generate_low_quality_text(503)),
        ],
    )
    filtered_df = filter_by_quality(
        with_conflicting_columns(documents_df, "Score"), model
    )
    assert_rows_equal(
        filtered_df, [(*row, None, "mine", "mine") for row in high_quality_rows]
    )
    plan = get_executed_plan(filtered_df)
    assert plan.count("regexp_extract_all") == 1 and "Python" not in plan


def test_empty_or_single_class_labels_produce_constant_score(spark, labelled):
    documents_df, _ = labelled
    for labels, expected_score in [
        ([], 0.5),
        ([(1, 1), (2, 1), (4, 1), (4, 1)], 0.875),
    ]:
        scored_df = score_quality(
            documents_df,
            train_quality_model(documents_df, create_labels_df(spark, labels)),
        )
        assert_rows_equal(scored_df.select("score").distinct(), [(expected_score,)])
    empty_df = create_documents_df(spark, [])
    assert filter_by_quality(
        empty_df, train_quality_model(empty_df, labelled[1])
    ).isEmpty()


def test_training_sample_is_independent_of_partitioning_and_row_order(labelled):
    documents_df, labels_df = labelled
    assert train_quality_model(
        documents_df, labels_df, sample_size=60
    ) == train_quality_model(
        documents_df.union(documents_df).repartition(5),
        labels_df.orderBy(desc("doc_id")),
        sample_size=60,
    )


def test_holdout_labels_do_not_leak_into_training(labelled):
    documents_df, labels_df = labelled
    flipped_df = labels_df.withColumn(
        "quality",
        when(in_fold(*QUALITY_FOLD), 1 - labels_df.quality).otherwise(
            labels_df.quality
        ),
    )
    assert fit_quality_model_with_holdout(
        documents_df, flipped_df
    ) == fit_quality_model_with_holdout(documents_df, labels_df)


def test_high_per_class_recall_on_holdout_sample(spark, larger_sample_dir):
    predictions_df = quality_scores(spark, larger_sample_dir).join(
        read_table(spark, larger_sample_dir, "labels"), "doc_id"
    )
    recall = dict(
        to_tuples(
            predictions_df.filter("held_out")
            .groupBy("quality")
            .agg(expr("avg(int(predicted = quality))"))
        )
    )
    assert recall[1] >= 0.97 and recall[0] >= 0.8
