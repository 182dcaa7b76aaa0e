"""Tests for the quality classifier's held-out accuracy and its solver's convergence."""

from __future__ import annotations

import random

import numpy as np
import pytest

from branchbook.llm.quality import fit_hinge_loss, fit_quality_model, score_quality
from tests.comparing import collect_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_df,
    generate_words,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id BIGINT, quality INT"


def generate_labelled_texts(n):
    """Yield labelled synthetic texts, a third corrupted by upper-casing, repetition or keyword stuffing."""
    rng = random.Random(0)
    corruptions = [
        lambda words: [f"{word.upper()}!!" for word in words],
        lambda words: [word for word in words[:5] for _ in range(12)],
        lambda words: [
            f"w{rng.randint(9000, 9009)}" if rng.random() < 0.4 else word
            for word in words
        ],
    ]
    for doc_id in range(n):
        words, is_good = generate_words(rng, rng.randint(30, 200)), doc_id % 3 != 0
        yield doc_id, " ".join(
            words if is_good else rng.choice(corruptions)(words)
        ), int(is_good)


def test_dual_coordinate_descent_converges_to_minimum():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(80, 4)).astype(np.float32)
    labels = np.sign(features @ [1, -2, 0, 0.5] + rng.normal(size=80) + 0.5)
    weights, bias = fit_hinge_loss(
        [(np.arange(4), vector) for vector in features], labels, 4, 0.5, 1e-4, 20_000
    )

    def objective(params):
        return (
            params @ params / 2
            + 0.5
            * np.maximum(0, 1 - labels * (features @ params[:4] + params[4])).sum()
        )

    solution = np.append(weights, bias)
    assert all(
        objective(solution) <= objective(solution + step) + 1e-3
        for step in rng.normal(size=(2000, 5)) * 0.02
    )


def test_model_fit_on_bounded_sample_classifies_held_out_rows(spark, either_join):
    rows = list(generate_labelled_texts(900))
    documents_df = create_df(spark, [row[:2] for row in rows])
    labels_df = create_df(
        spark, [(doc_id, label) for doc_id, _, label in rows[:600]], LABEL_SCHEMA
    )
    model = fit_quality_model(documents_df, labels_df, max_sample_rows=300)
    scores = dict(
        collect_rows(score_quality(documents_df, model).select("doc_id", "score"))
    )
    assert (
        np.mean([(scores[doc_id] >= 0.3) == label for doc_id, _, label in rows[600:]])
        >= 0.98
    )


def test_edge_case_rows_and_labels(spark):
    rows = list(generate_labelled_texts(120))
    edge_cases = [
        (200, None),
        (201, ""),
        (202, rows[1][1]),
        (202, rows[1][1]),
        (None, rows[1][1]),
    ]
    edge_cases += [(203, " ".join(generate_words(random.Random(1), 200_000)))]
    labels = [(doc_id, label) for doc_id, _, label in rows] * 2 + [
        (None, 1),
        (5, None),
        (200, 7),
        (202, 0),
        (202, 1),
        (999, 1),
    ]
    documents_df = with_conflicting_columns(
        create_df(spark, [row[:2] for row in rows] + edge_cases)
    )
    scored_df = score_quality(
        documents_df,
        fit_quality_model(
            documents_df,
            with_conflicting_columns(create_df(spark, labels, LABEL_SCHEMA)),
        ),
    )
    actual = collect_rows(scored_df.select("doc_id", "score"))
    scores = dict(actual)
    assert len(actual) == 126 and all(0 <= score <= 1 for score in scores.values())
    assert scores[200] == scores[201] and scores[1] == scores[202] == scores[None]
    assert scores[203] > 0.5
    assert_conflicting_columns_preserved(scored_df)


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, labels, score
):
    documents_df = create_df(spark, [(1, "a"), (2, "b")])
    model = fit_quality_model(documents_df, create_df(spark, labels, LABEL_SCHEMA))
    assert [row.score for row in score_quality(documents_df, model).collect()] == [
        pytest.approx(score)
    ] * 2
    assert score_quality(create_df(spark, []), model).collect() == []
