"""Tests for CRF marginals against brute-force enumeration, and for held-out accuracy. The insults are made up."""

import itertools
import random

import numpy as np
import pytest

from quotelake.llm.crf import forward_backward
from quotelake.llm.toxicity import SPANS_SCHEMA, ToxicityModel, score_toxicity
from tests.builders import collect_dicts, collect_sorted_tuples, values
from tests.llm.corpus import (
    documents,
    sort_nulls_first,
    labels,
    edge_case_documents,
    edge_case_rows,
    generate_text,
    table,
)

INSULTS = ["grobnik", "zarfle", "wuxxer"]


def generate_toxic_text(rng, insult):
    return (
        f"{generate_text(rng, rng.randrange(1, 40))} {insult} {generate_text(rng, 30)}"
    )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return [
        (
            generate_toxic_text(rng, rng.choice(INSULTS))
            if i % 4 == 0
            else generate_text(rng, 50)
        )
        for i in range(600)
    ]


@pytest.fixture(scope="module")
def model(spark, texts):
    return ToxicityModel.fit(
        documents(spark, texts), labels(spark, [int(i % 4 == 0) for i in range(400)])
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    lengths = [1, 9, 2]
    transitions = rng.normal(0, 2, (2, 2))
    scores = rng.normal(0, 2, sum(lengths))
    unary_marginals, pairwise_marginals = [], []
    for sequence_scores in np.split(scores, np.cumsum(lengths)[:-1]):
        tags = np.pad(
            list(itertools.product([0, 1], repeat=len(sequence_scores))),
            ((0, 0), (1, 1)),
        )
        weights = np.exp(
            tags[:, 1:-1] @ sequence_scores
            + transitions[tags[:, :-1], tags[:, 1:]].sum(axis=1)
        )
        unary_marginals += list(weights @ tags[:, 1:-1] / weights.sum())
        pairwise_marginals += list(
            weights @ (tags[:, 1:-1] & tags[:, :-2]) / weights.sum()
        )
    starts = np.isin(np.arange(len(scores)), [0, 1, 10])
    assert np.allclose(
        forward_backward(scores, starts, transitions),
        [unary_marginals, pairwise_marginals],
    )


def test_classifies_held_out_documents(spark, texts, model):
    scored_df = score_toxicity(documents(spark, texts).where("doc_id >= 400"), model)
    assert values(scored_df.where("score >= 0.5"), "doc_id") == list(range(400, 600, 4))


def test_detects_span_at_end_of_long_text_with_code_point_offsets(spark, model):
    clean_text = "🚀 " + generate_text(random.Random(2), 50_000)
    clean_row, toxic_row = collect_dicts(
        score_toxicity(
            documents(spark, [clean_text, f"{clean_text}\n «Zarfle!»"]), model
        ).orderBy("doc_id")
    )
    assert clean_row["score"] < 0.5 <= toxic_row["score"] and not clean_row["spans"]
    assert [
        toxic_row["text"][span["start"] : span["end"]] for span in toxic_row["spans"]
    ] == ["Zarfle"]


def test_fit_spans_learns_toxic_phrases_made_of_benign_words(spark):
    rng = random.Random(3)
    phrases = ["soggy turnip", "soggy", "turnip"] * 150
    texts = [generate_toxic_text(rng, phrase) for phrase in phrases]
    starts = [text.find("soggy turnip") for text in texts]
    spans = [[(start, start + 12, 1.0)] if start >= 0 else [] for start in starts]
    docs_df = documents(spark, texts)
    model = ToxicityModel.fit_spans(
        docs_df,
        table(
            spark, f"doc_id long, spans {SPANS_SCHEMA}", list(enumerate(spans))[:300]
        ),
    )
    predicted_spans_df = score_toxicity(
        docs_df.where("doc_id >= 300"), model
    ).selectExpr("doc_id", "inline(spans)")
    assert collect_sorted_tuples(predicted_spans_df, "doc_id", "start", "end") == [
        (i, starts[i], starts[i] + 12) for i in range(300, 450, 3)
    ]


def test_toxic_near_duplicates_do_not_make_benign_words_toxic(spark, texts):
    rng = random.Random(4)
    shared_prefix = (
        f"{generate_text(rng, 60)} lighthouse {generate_text(rng, 60)} zarfle"
    )
    docs_df = documents(
        spark,
        [*texts, *(f"{shared_prefix} {generate_text(rng, 2)}" for _ in range(300))],
    )
    model = ToxicityModel.fit(
        docs_df, labels(spark, [int(i % 4 == 0 or i >= 600) for i in range(900)])
    )
    assert (
        values(score_toxicity(documents(spark, ["ba lighthouse ce"]), model), "score")[
            0
        ]
        < 0.5
    )


def test_handles_edge_case_rows(spark, model):
    docs_df = edge_case_documents(spark)
    labels_df = table(
        spark,
        "doc_id long, label int",
        [(1, 0), (4, 1), (4, 0), (5, None), (None, 1), (7, 0), (99, 1)],
    )
    for fitted_model in (
        model,
        ToxicityModel.fit(docs_df, labels_df),
        ToxicityModel.fit(docs_df.limit(0), labels_df),
    ):
        scored_df = score_toxicity(docs_df, fitted_model).selectExpr(
            "doc_id", "score BETWEEN 0 AND 0.5", "size(spans)"
        )
        assert collect_sorted_tuples(scored_df) == sort_nulls_first(
            (doc_id, True, 0) for doc_id, *_ in edge_case_rows()
        )
    assert score_toxicity(docs_df.limit(0), model).isEmpty()
