import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.compare import assert_rows_equal, to_dicts
from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)
from tickloom.llm.columns import in_fold
from tickloom.llm.ftrl import Example, Ftrl, fit_temperature, softmax
from tickloom.llm.language import (
    identify_language,
    filter_by_language,
    train_language_model,
)
from tickloom.llm.queries import (
    LANGUAGE_FOLD,
    fit_language_model_with_holdout,
    language_predictions,
    read_table,
)

TRAINING_ROWS = [
    (n, generate_text(n, 40, language), language)
    for n in range(40)
    for language in SYLLABLES
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, "en"), (1, "123", "xx"), (2, generate_text(5), None)]
    return train_language_model(
        create_documents_df(
            spark, TRAINING_ROWS + invalid_rows + TRAINING_ROWS[:1] * 200
        )
    )


def test_l1_regularization_zeroes_uninformative_features():
    rng = np.random.default_rng(0)
    examples = [
        Example(np.array([n % 2, 2 + rng.integers(500)]), np.array([1.0, 0.1]), n % 2)
        for n in range(400)
    ]
    weights = Ftrl(l1=0.2).fit(examples, 502, 2)
    assert weights[:2].argmax(axis=1).tolist() == [0, 1]
    assert not weights[2:].any()
    assert Ftrl(l1=0).fit(examples, 502, 2)[2:].any()


def test_temperature_scaling_corrects_overconfidence_and_keeps_probabilities_below_one():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(20_000, 3))
    labels = (rng.random((20_000, 1)) > softmax(logits).cumsum(axis=1)).sum(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.05)
    separable_logits = np.array([[3.0, 0.0]] * 8)
    assert softmax(
        separable_logits / fit_temperature(separable_logits, np.zeros(8, dtype=int))
    )[0, 0] == pytest.approx(8.5 / 9)


def test_predicts_expected_language_for_edge_case_texts(spark, model):
    long_text = generate_text(1, 300, "de") + " " + generate_text(2, 60_000, "ru")
    cases = [
        (None, "und"),
        ("", "und"),
        ("12 + 3 😀", "und"),
        (generate_text(77).upper(), "en"),
        (long_text, "ru"),
    ]
    cases += [(generate_text(78, 4, language), language) for language in SYLLABLES] * 2
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(None, *case) for case in cases]),
        "score",
        "lang_pred",
    )
    predictions = to_dicts(identify_language(docs_df, model))
    assert len(predictions) == len(cases) and model.languages == ("de", "en", "ru")
    for row in predictions:
        assert row["lang_pred"] == row["lang"]
        assert row["score"] == 0 if row["lang"] == "und" else 0.5 < row["score"] <= 1


def test_filter_drops_undetermined_unknown_and_excluded_languages(spark, model):
    rows = [
        (1, generate_text(70)),
        (1, generate_text(70)),
        (2, generate_text(71, 80, "de")),
        (3, None),
        (4, "???"),
        (5, "日本語のテキストです" * 9),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows), "score")
    filtered_df = filter_by_language(docs_df, model)
    assert_rows_equal(filtered_df, [(*row, None, "mine", "mine") for row in rows[:3]])
    assert get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
    assert_rows_equal(
        filter_by_language(docs_df, model, languages=("de",)).select("doc_id"), [(2,)]
    )


def test_small_sample_retains_rare_language_and_is_independent_of_row_order(spark):
    rows = [(n, generate_text(n), "en") for n in range(500)] + [
        (n, generate_text(n, 80, "de"), "de") for n in range(6)
    ]
    forward_model, reversed_model = (
        train_language_model(create_documents_df(spark, train_rows), sample_size=24)
        for train_rows in (rows, rows[::-1])
    )
    assert (
        np.array_equal(forward_model.weights, reversed_model.weights)
        and forward_model.temperature == reversed_model.temperature
    )
    assert (
        identify_language(
            create_documents_df(spark, [(1, generate_text(900, 80, "de"))]),
            forward_model,
        )
        .first()
        .lang_pred
        == "de"
    )


def test_empty_training_set_predicts_undetermined_for_all_texts(spark):
    model = train_language_model(create_documents_df(spark, []))
    docs_df = create_documents_df(spark, [(1, "words"), (2, None)])
    assert_rows_equal(
        identify_language(docs_df, model).select("lang_pred", "score"),
        [("und", 0.0)] * 2,
    )
    assert_rows_equal(filter_by_language(docs_df, model).select("doc_id"), [(1,)])


def test_empty_input_returns_no_predictions(spark, model):
    assert identify_language(create_documents_df(spark, []), model).isEmpty()


def test_rejects_high_cardinality_language_column(spark):
    with pytest.raises(ValueError, match="more than 256 values"):
        train_language_model(
            create_documents_df(spark, [(n, "word", str(n)) for n in range(300)])
        )


def test_held_out_documents_do_not_leak_into_training(spark):
    docs_df = create_documents_df(spark, TRAINING_ROWS)
    corrupted_columns = {
        name: when(in_fold(*LANGUAGE_FOLD), "zz").otherwise(col(name))
        for name in ("text", "lang")
    }
    assert np.array_equal(
        fit_language_model_with_holdout(docs_df).weights,
        fit_language_model_with_holdout(docs_df.withColumns(corrupted_columns)).weights,
    )


def test_held_out_sample_predictions_are_accurate_and_calibrated(
    spark, larger_sample_dir
):
    docs_df = read_table(spark, larger_sample_dir, "documents")
    predictions_df = language_predictions(spark, larger_sample_dir).join(
        docs_df, "doc_id"
    )
    accuracy, confidence = (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang_pred = lang))", "avg(score)")
        .first()
    )
    assert accuracy >= 0.98
    assert confidence == pytest.approx(accuracy, abs=0.04)
