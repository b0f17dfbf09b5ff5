"""Test the GRU language identifier's gradients and its accuracy on held-out texts."""

import zlib

import numpy as np
import pytest

from feedwarden.llm import gru, queries
from feedwarden.llm.language_id import (
    identify_languages,
    segment_languages,
    train_language_identifier,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    assert_passed_through,
    collect_sorted_by_id,
    make_documents,
    generate_prose,
    add_conflicting_columns,
)


def labelled_docs(spark):
    languages = list(SYLLABLES) * 20
    texts = [
        generate_prose(seed, 30, language) for seed, language in enumerate(languages)
    ]
    return make_documents(
        spark, [*texts, None, "12", "no label"], lang=[*languages, "xx", "xx", None]
    )


@pytest.fixture(scope="module")
def identifier(spark):
    return train_language_identifier(
        add_conflicting_columns(labelled_docs(spark), "rank", "draw"), steps=80
    )


@pytest.fixture
def network() -> gru.GruWeights:
    weights = gru.init_weights(3, 4, np.random.default_rng(0))
    return gru.GruWeights(*(array.astype(float) for array in weights))


def test_gradients_match_finite_differences(network):
    windows = np.array([[1, 2, 3, 1, 2], [3, 3, 1, gru.PAD, gru.PAD]])
    labels = np.array([[0, 0, 1, 1, 1], [2, 2, 2, 2, 2]])

    def compute_loss() -> float:
        window, position = np.nonzero(windows != gru.PAD)
        probs = gru.predict_proba(network, windows)
        return -np.log(probs[position, labels[window, position], window]).mean()

    rng = np.random.default_rng(1)
    for weights, gradient in zip(
        network, gru.compute_gradients(network, windows, labels)
    ):
        perturbation = rng.normal(0, 1e-6, weights.shape) * (gradient != 0)
        weights += perturbation
        loss_plus = compute_loss()
        weights -= 2 * perturbation
        assert loss_plus - compute_loss() == pytest.approx(
            2 * (gradient * perturbation).sum(), rel=1e-4, abs=0
        )
        assert loss_plus != compute_loss()
        weights += perturbation


def test_predictions_ignore_padding_and_use_bidirectional_context(network):
    def predict_second_position(*window: int) -> np.ndarray:
        return gru.predict_proba(network, np.array([window]))[1]

    assert np.allclose(
        predict_second_position(1, 2, 3),
        predict_second_position(1, 2, 3, gru.PAD, gru.PAD),
    )
    assert not np.allclose(
        predict_second_position(1, 2, 3), predict_second_position(9, 2, 3)
    )
    assert not np.allclose(
        predict_second_position(1, 2, 3), predict_second_position(1, 2, 9)
    )


def test_held_out_accuracy(spark, small_dir, sample_documents):
    rows = collect_sorted_by_id(queries.predicted_languages(spark, small_dir))
    is_correct = []
    for document, row in zip(sample_documents, rows, strict=True):
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert (row["lang_pred"] == "und") == (
            not any(map(str.isalpha, document["text"]))
        )
        assert 0 <= row["score"] <= 1
        if row["held_out"] and row["lang_pred"] != "und":
            is_correct.append(row["lang_pred"] == document["lang"])
    assert sum(is_correct) >= 0.95 * len(is_correct) > 20


def test_handles_edge_cases_and_long_texts_without_truncation(spark, identifier):
    mostly_bb_text = generate_prose(1, 5_000, "aa") + generate_prose(2, 40_000, "bb")
    texts = [
        *EDGE_CASE_TEXTS[:5],
        mostly_bb_text,
        generate_prose(99, 5, "cc"),
        generate_prose(99, 5, "cc"),
    ]
    docs = make_documents(spark, texts, [*range(6), None, None])
    rows = collect_sorted_by_id(
        identify_languages(
            add_conflicting_columns(docs, "lang", "has_letter", "score"), identifier
        )
    )
    assert identifier.languages == ("aa", "bb", "cc")
    assert [row["lang_pred"] for row in rows] == [*["und"] * 5, "bb", "cc", "cc"]
    assert rows[0]["score"] == 0 and 0.8 < rows[5]["score"] < 0.95
    assert_passed_through(rows, "lang", "has_letter")
    assert identify_languages(make_documents(spark, []), identifier).collect() == []


def test_segmentation_labels_every_position(spark, identifier):
    first = generate_prose(101, 20, "cc")
    second = generate_prose(102, 20, "bb")
    mixed_row, null_row = collect_sorted_by_id(
        segment_languages(make_documents(spark, [first + second, None]), identifier)
    )
    labels = [
        segment["lang"]
        for segment in mixed_row["segments"]
        for _ in range(segment["start"], segment["end"])
    ]
    true_labels = ["cc"] * len(first) + ["bb"] * len(second)
    assert sum(
        predicted == expected
        for predicted, expected in zip(labels, true_labels, strict=True)
    ) > 0.95 * len(true_labels)
    assert null_row["segments"] == []


def test_training_does_not_depend_on_partitioning(spark):
    single_partition_model, multi_partition_model = (
        train_language_identifier(
            labelled_docs(spark).repartition(num_partitions), per_language=5, steps=2
        )
        for num_partitions in (1, 5)
    )
    assert all(
        map(
            np.array_equal,
            single_partition_model.network,
            multi_partition_model.network,
        )
    )


def test_predicts_undetermined_when_trained_without_labels(spark):
    docs = make_documents(spark, ["some words"], lang=[None])
    (row,) = collect_sorted_by_id(
        identify_languages(docs, train_language_identifier(docs))
    )
    assert (row["lang_pred"], row["score"]) == ("und", 0)
