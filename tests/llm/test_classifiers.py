"""Tests for the language, toxicity and quality classifiers: numerical correctness, held-out accuracy and edge cases."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    sample,
    generate_words,
)
from tidemark.llm import quality, queries
from tidemark.llm.convolution import ConvNet, split_into_windows
from tidemark.llm.language import fit_language_model
from tidemark.llm.toxicity import calibrate_thresholds, fit_toxicity_model
from tidemark.session import create_local_df

pytestmark = pytest.mark.side_by_side

# Invented words that stand in for insults.
TOXIC_WORDS = ["grobnik", "snarlok", "vexmold"]


def make_small_network() -> tuple[ConvNet, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    network = ConvNet(rng.normal(size=(12, 3)), (1, 3), 2, 3, rng)
    network.weights[:] = rng.normal(size=network.weights.shape)
    return network, rng.integers(1, 12, (30, 2)), np.array([11, 2, 17])


def test_windowed_convolution_matches_full_sequence():
    network, tokens, lengths = make_small_network()
    windowed_probabilities = network.probabilities(
        *split_into_windows(tokens, lengths, 4, 2)
    )
    for sequence, probabilities in zip(
        np.split(tokens, lengths.cumsum()[:-1]), windowed_probabilities, strict=True
    ):
        vectors = np.vstack(
            [network.embeddings[sequence].sum(axis=1), np.zeros((3, 3))]
        )
        max_pooled = np.max(
            [
                vectors[start : start + 3].ravel() @ network.filters
                for start in range(len(sequence) + 1)
            ],
            axis=0,
        )
        exp_logits = np.exp(np.maximum(max_pooled, 0) @ network.weights)
        assert probabilities == pytest.approx(exp_logits / exp_logits.sum(), rel=1e-4)


def test_gradients_match_finite_differences():
    network, tokens, lengths = make_small_network()
    network.filter_bias += 0.1
    batch = split_into_windows(tokens, lengths, 4, 2)
    labels = np.array([2, 0, 1])
    embedding_rows, gradients = network.gradients(*batch, labels)
    parameters = (
        network.embeddings,
        network.filters,
        network.filter_bias,
        network.weights,
        network.bias,
    )
    for parameter, gradient in zip(parameters, gradients, strict=True):
        indices = embedding_rows if parameter is network.embeddings else slice(None)
        losses = []
        for step in (1e-3, -2e-3, 1e-3):
            parameter[indices] += step * gradient / np.linalg.norm(gradient)
            losses.append(
                -np.log(network.probabilities(*batch)[np.arange(3), labels]).mean()
            )
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(
            np.linalg.norm(gradient), rel=0.02
        )


def test_identifies_language_of_unseen_and_edge_case_texts(spark):
    train_rows = [
        (n, generate_text(n, 30, lang), lang)
        for n, lang in enumerate(["aa"] * 200 + ["bb", "cc"] * 10)
    ]
    model = fit_language_model(
        documents(spark, train_rows + make_edge_case_rows()), steps=100
    )
    expected = {
        generate_text(999, 6, lang): lang for lang in model.languages
    } | dict.fromkeys([None, "", "12 + 3!"], "und")
    expected[f"{generate_text(1, 20_000)} {generate_text(2, 90_000, 'cc')}"] = "cc"
    docs = documents(spark, [(None, text) for text in expected] * 2)
    predictions = (
        docs.select("text", model.identify("text").alias("best")).distinct().collect()
    )
    assert model.languages == ["aa", "bb", "cc"] and len(predictions) == len(expected)
    assert {row.text: row.best.language for row in predictions} == expected
    assert all(
        row.best.score == 0 if row.best.language == "und" else 0.5 < row.best.score <= 1
        for row in predictions
    )


def test_flags_single_toxic_word_at_any_position(spark):
    rows = [
        (
            n,
            f"{generate_text(n, n % 50)} {TOXIC_WORDS[n % 3] * (n % 5 == 0)} {generate_text(-n, 20)}",
        )
        for n in range(400)
    ]
    labels = [
        *((n, int(n % 5 == 0)) for n in range(400)),
        (0, 0),
        (1, None),
        (None, 1),
        (-1, 1),
        (777, 1),
    ]
    model = fit_toxicity_model(
        documents(spark, rows + make_edge_case_rows()),
        create_local_df(spark, labels, "doc_id long, toxic int"),
    )
    toxic_rows = [
        (1, "Grobnik!"),
        (2, f"{generate_text(5, 100_000)} snarlok"),
        (3, f"{generate_text(6, 31)} vexmold {generate_text(7, 9)}"),
    ]
    scored_rows = (
        documents(spark, toxic_rows + make_edge_case_rows())
        .select("doc_id", model.score("text").alias("score"))
        .collect()
    )
    assert sorted(
        row.doc_id for row in scored_rows if row.score >= queries.TOXICITY_THRESHOLD
    ) == [1, 2, 3]
    assert all(0 <= row.score <= 1 for row in scored_rows)


def test_calibrates_threshold_per_language(spark):
    rows = [("aa", 0.1, 0), ("aa", 0.3, 1), ("bb", 0.7, 0), ("bb", 1.0, 1)] * 5 + [
        ("cc", 0.9, 1),
        (None, 0.5, None),
    ]
    scored_df = create_local_df(spark, rows, "language string, score double, label int")
    thresholds = {
        row.language: row.threshold for row in calibrate_thresholds(scored_df).collect()
    }
    assert thresholds == pytest.approx(
        {"aa": 0.2, "bb": 0.85, "cc": 0.2, None: 0.2}, abs=1e-3
    )
    assert {
        row.threshold
        for row in calibrate_thresholds(
            scored_df, default=0.6, min_examples=99
        ).collect()
    } == {0.6}


def test_expectation_maximisation_recovers_true_accuracies():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.95, 0.9, 0.8, 0.99, 0.7])
    accuracy_on_bad = np.array([0.9, 0.6, 0.8, 0.4, 0.7])
    is_good = rng.random((80_000, 1)) < 0.75
    predicted_good = (
        rng.random((80_000, 5)) < np.where(is_good, accuracy_on_good, accuracy_on_bad)
    ) == is_good
    votes = np.where(
        rng.random((80_000, 5)) < 0.2,
        quality.ABSTAIN,
        np.where(predicted_good, quality.GOOD, quality.BAD),
    )
    model = quality.estimate_accuracies(*np.unique(votes, axis=0, return_counts=True))
    estimates = [model.good_share, *model.right_on_good, *model.right_on_bad]
    assert estimates == pytest.approx(
        [0.75, *accuracy_on_good, *accuracy_on_bad], abs=0.02
    )


def test_labelling_functions_abstain_on_short_texts_and_label_texts_independently():
    line = generate_text(1, 30)
    votes = quality.apply_labelling_functions(
        pa.array(["", "### ###", line, line, f"{line}\n{line}\n{line}"])
    )
    assert [set(text_votes) for text_votes in votes] == [{quality.ABSTAIN}] * 2 + [
        {quality.GOOD}
    ] * 2 + [{quality.GOOD, quality.BAD}]


def test_quality_filter_drops_junk_and_blank_rows_and_preserves_columns(spark):
    # Corrupt synthetic text on purpose to produce low-quality documents.
    corruptions = [
        " | ".join,
        lambda words: "!! ".join(words).upper(),
        "### ".join,
        lambda words: " ".join(words[:1] * 60),
    ]
    junk_rows = [
        (1000 + n, corruptions[n % 4](generate_words(n, 60))) for n in range(60)
    ]
    junk_rows.append(
        (2000, f"{generate_text(3, 5_000)} {'$$$ '.join(generate_words(4, 50_000))}")
    )
    good_rows = [(n, generate_text(n, 1 + n)) for n in range(300)]
    filtered_df = quality.drop_low_quality(
        documents(spark, good_rows + junk_rows + make_edge_case_rows())
    )
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        documents(spark, good_rows + make_edge_case_rows()[3:])
    )


def test_models_fitted_on_empty_tables_return_defaults(spark):
    empty_docs = documents(spark, [])
    empty_labels = create_local_df(spark, [], "doc_id long, toxic int")
    prediction_cols = fit_language_model(empty_docs).identify(
        "text"
    ), fit_toxicity_model(empty_docs, empty_labels).score("text")
    assert documents(spark, [(1, "ka lo")]).select(*prediction_cols).first() == (
        ("und", 0),
        0,
    )
    assert (
        quality.drop_low_quality(empty_docs).isEmpty()
        and empty_docs.select(*prediction_cols).isEmpty()
    )


def held_out(ids, num_folds: int, fold: int):
    return ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_folds == fold)


def test_language_query_is_accurate_without_held_out_labels(
    spark, medium_tables, tmp_path
):
    docs, data_dir = sample(medium_tables), tmp_path
    docs.assign(lang=docs.lang.mask(held_out(docs.doc_id, 4, 2), "xx")).to_parquet(
        data_dir / "documents.parquet"
    )
    predictions = (
        queries.document_languages(spark, str(data_dir))
        .toPandas()
        .merge(docs, on="doc_id")
    )
    assert len(predictions) == len(docs) and predictions.held_out.equals(
        held_out(predictions.doc_id, 4, 2)
    )
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() >= 0.98


def test_toxicity_query_is_accurate_without_held_out_labels(
    spark, sample_tables, tmp_path
):
    labels = sample(f"{sample_tables}/sf0.1", "labels")
    data_dir = tmp_path
    (data_dir / "documents.parquet").symlink_to(
        f"{sample_tables}/sf0.1/documents.parquet"
    )
    flipped_labels = labels.toxic.mask(held_out(labels.doc_id, 3, 1), 1 - labels.toxic)
    labels.assign(toxic=flipped_labels).to_parquet(data_dir / "labels.parquet")
    scores = queries.toxicity_scores(spark, str(data_dir)).toPandas()
    assert scores.score.between(0, 1).all() and list(scores.predicted) == list(
        scores.score >= 0.7
    )
    held_out_df = scores[scores.held_out].merge(labels, on="doc_id")
    for predictions in (held_out_df.predicted, held_out_df.flagged):
        assert (
            2
            * (predictions * held_out_df.toxic).sum()
            / (predictions.sum() + held_out_df.toxic.sum())
            >= 0.85
        )


def test_quality_query_agrees_with_unseen_labels(spark, medium_tables):
    predictions = (
        queries.quality_scores(spark, medium_tables)
        .toPandas()
        .merge(sample(medium_tables, "labels"), on="doc_id")
    )
    assert predictions.keep[predictions.quality == 1].mean() >= 0.995
    assert predictions.keep[predictions.quality == 0].mean() <= 0.05
