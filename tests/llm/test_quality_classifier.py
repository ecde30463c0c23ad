"""Test the k-NN quality classifier: parity with brute force, held-out accuracy and training sample limits."""

import random

import numpy as np
import pyarrow as pa
import pytest

from quotelake.llm.quality_classifier import PRIOR_WEIGHT, NeighbourModel, score_quality
from quotelake.llm.training import SampleLimits, collect_labelled_sample
from tests.builders import collect_sorted_tuples, values
from tests.llm.corpus import (
    documents,
    labels,
    edge_case_documents,
    edge_case_rows,
    generate_text,
    table,
)

# Transformations that turn synthetic text into low-quality examples.
TEXT_CORRUPTIONS = (
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: text[:20] * 20,
)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    clean_texts = [generate_text(rng, rng.randint(40, 200)) for _ in range(800)]
    return [
        TEXT_CORRUPTIONS[i % 3](text) if i % 4 == 0 else text
        for i, text in enumerate(clean_texts)
    ]


@pytest.fixture(scope="module")
def known(spark):
    return labels(spark, [int(i % 4 != 0) for i in range(400)])


@pytest.fixture(scope="module")
def model(spark, texts, known):
    return NeighbourModel.fit(documents(spark, texts), known)


def test_detects_held_out_low_quality_documents(spark, texts, model):
    scored_df = score_quality(documents(spark, texts).where("doc_id >= 400"), model)
    assert values(scored_df.where("score < 0.5"), "doc_id") == list(range(400, 800, 4))


def test_blockwise_knn_scores_match_brute_force(spark, texts, model):
    noisy_model = model._replace(
        labels=np.random.default_rng(1).integers(0, 2, len(model.labels))
    )
    prior = (noisy_model.labels.sum() + 1) / (len(noisy_model.labels) + 2)

    def reference_score(text):
        similarities = noisy_model.vectors @ noisy_model.embed(pa.array([text]))[0]
        weights = np.where(similarities >= sorted(similarities)[-5], similarities, 0)
        return (weights @ noisy_model.labels + PRIOR_WEIGHT * prior) / (
            weights.sum() + PRIOR_WEIGHT
        )

    scored_rows = collect_sorted_tuples(
        score_quality(documents(spark, texts).coalesce(1), noisy_model, neighbours=5),
        "doc_id",
        "score",
    )
    assert [score for _, score in scored_rows] == pytest.approx(
        list(map(reference_score, texts))
    )


def test_vote_includes_all_tied_neighbours(model):
    tied_model = model._replace(
        vectors=np.array([[1.0, 0]] * 4), labels=np.array([0, 1, 1, 0])
    )
    assert tied_model.vote(
        np.array([[1.0, 0], [-1, 0], [0, 0]]), neighbours=1
    ) == pytest.approx([0.5] * 3)


def test_sample_is_deduplicated_untruncated_bounded_and_deterministic(
    spark, texts, known
):
    docs = documents(spark, [texts[i % 200] for i in range(400)])
    limits = SampleLimits(documents=60, text_bytes=30_000)
    sample = collect_labelled_sample(docs, known, limits, balanced=True)
    sampled_texts = sample["text"].to_pylist()
    assert 20 < len(set(sampled_texts)) == len(sampled_texts) <= 60 and set(
        sampled_texts
    ) <= set(texts)
    assert sum(map(len, sampled_texts)) <= 30_000
    assert (
        collect_labelled_sample(docs.repartition(3), known, limits, balanced=True)
        == sample
    )


def test_handles_edge_case_rows(spark, model):
    docs = edge_case_documents(spark)
    labels_df = table(
        spark,
        "doc_id long, label int",
        [(1, 0), (4, 1), (4, 0), (5, None), (None, 1), (7, 0), (99, 1)],
    )
    for fitted_model in (model, NeighbourModel.fit(docs, labels_df)):
        scored_rows = collect_sorted_tuples(
            score_quality(docs, fitted_model), "text", "score"
        )
        assert len(scored_rows) == len(edge_case_rows()) and all(
            0 <= score <= 1 for _, score in scored_rows
        )
        assert len({(text or "", score) for text, score in scored_rows}) == len(
            {text or "" for text, _ in scored_rows}
        )
    assert set(
        values(
            score_quality(docs, NeighbourModel.fit(docs.limit(0), labels_df)), "score"
        )
    ) == {0.5}
    assert score_quality(docs.limit(0), model).isEmpty()
