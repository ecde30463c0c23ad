"""Test the Pitman-Yor sampler against the exact posterior, and the sharded model against an unsharded one."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotelake.llm import bigram_shards
from quotelake.llm.language_model import Sampler, score_language_model
from quotelake.llm.packing import pack, unpack
from quotelake.llm.seating import ROOM, PitmanYor
from tests.builders import collect_dicts, collect_sorted_tuples, values
from tests.llm.corpus import (
    documents,
    sort_nulls_first,
    split_lowercase_words,
    edge_case_documents,
    edge_case_rows,
)

FAST_SAMPLER = Sampler(burn_in=0, samples=2)


@pytest.fixture
def sample_everything(monkeypatch):
    """Disable subsampling so a small corpus has frequent words, and contexts and bigrams that span shards."""
    monkeypatch.setattr(bigram_shards, "SAMPLE_ONE_IN", 1)


def tokenize_text(text):
    return [*split_lowercase_words(text), None]


def reference_unigram_stats(text, training_texts):
    counts = Counter(
        token
        for training_text in training_texts
        for token in tokenize_text(training_text)
    )
    total = counts.total()
    tokens = tokenize_text(text)
    score = sum(
        math.log10((counts[token] + 1) / (total + len(counts) + 1)) for token in tokens
    )
    return len(tokens), sum(token in counts for token in tokens), total, score


def test_pack_unpack_round_trips_arrays():
    arrays = [
        np.array([-1, 2**40]),
        np.array([], np.int32),
        np.array([2**64 - 1], np.uint64),
        np.arange(9)[::2] > 3,
    ]
    assert [(a.dtype, a.tolist()) for a in unpack(pack(*arrays))] == [
        (a.dtype, a.tolist()) for a in arrays
    ]


def test_sampler_converges_to_exact_posterior():
    process = PitmanYor(0.7, 1.5)
    dishes = "aabaaba"
    base_probs = {"a": 0.4, "b": 0.1}
    exact_weights = Counter()

    def enumerate_seatings(remaining, tables, weight):
        if not remaining:
            exact_weights[
                tuple(
                    sum(dish == base_dish for dish, _ in tables)
                    for base_dish in base_probs
                )
            ] += weight
            return
        new_table_weight = (
            process.strength + process.discount * len(tables)
        ) * base_probs[remaining[0]]
        enumerate_seatings(
            remaining[1:], [*tables, (remaining[0], 1)], weight * new_table_weight
        )
        for i, (dish, size) in enumerate(tables):
            if dish == remaining[0]:
                updated_tables = [*tables[:i], (dish, size + 1), *tables[i + 1 :]]
                enumerate_seatings(
                    remaining[1:], updated_tables, weight * (size - process.discount)
                )

    enumerate_seatings(dishes, [], 1.0)
    rng, table_counts = np.random.default_rng(1), np.ones((50_000, 2), int)
    for _ in range(12):
        rates = np.outer(
            process.draw_rates(table_counts.sum(axis=1), rng), list(base_probs.values())
        )
        table_counts = process.draw_tables(
            np.tile([5, 2], len(table_counts)), rates.ravel(), rng
        ).reshape(-1, 2)
    observed = Counter(map(tuple, table_counts.tolist()))
    assert (
        max(
            abs(observed[state] / len(table_counts) - weight / exact_weights.total())
            for state, weight in exact_weights.items()
        )
        < 0.01
    )


def test_large_customer_counts_are_sampled_in_chunks():
    customer_counts = np.array([0, 1, ROOM, 10**9 * ROOM + 1])
    draw_tables = PitmanYor(0.5, 1).draw_tables
    assert draw_tables(
        customer_counts, np.full(4, 1e-12), np.random.default_rng(1)
    ).tolist() == [0, 1, 1, 10**9 + 1]
    assert (
        draw_tables(
            customer_counts, np.full(4, 1e40), np.random.default_rng(1)
        ).tolist()
        == customer_counts.tolist()
    )


def test_score_matches_closed_form_when_seating_is_unique(spark):
    sampler = Sampler(PitmanYor(0.5, 1), PitmanYor(0.5, 1), burn_in=0, samples=1)
    scored_df = score_language_model(
        documents(spark, ["a b", "A c"]), F.col("doc_id") == 0, sampler
    )
    unknown_prob = 2.5 / 4 / 4
    known_prob = 0.5 / 4 + unknown_prob
    expected = math.log10(
        (0.5 + 1.5 * known_prob) / 2 * (1.5 * unknown_prob / 2) * known_prob
    )
    assert collect_sorted_tuples(scored_df, "doc_id", "score", "perplexity")[
        1
    ] == pytest.approx((1, expected, 10 ** (-expected / 3)))


def test_sharded_model_matches_unsharded_model(spark, at_scale, sample_everything):
    rng = random.Random(1)

    def generate_markov_text():
        words = [0]
        for _ in range(rng.randrange(150)):
            words.append(
                rng.choice([0, 0, 0, words[-1] + 1, int(rng.paretovariate(0.5))])
            )
        return " ".join(map(str, words))

    texts = [generate_markov_text() for _ in range(300)]
    docs = documents(spark, texts)
    is_training = F.col("doc_id") >= 50
    unsharded = collect_dicts(score_language_model(docs, is_training).orderBy("doc_id"))
    sharded = collect_dicts(
        score_language_model(docs, is_training, shard_bytes=8_000).orderBy("doc_id")
    )
    for row, text in zip(sharded[:60], texts, strict=False):
        stats = (
            row["n_tokens"],
            row["n_known"],
            row["train_tokens"],
            row["unigram_score"],
        )
        assert stats == pytest.approx(reference_unigram_stats(text, texts[50:]))

    def sum_held_out(rows, column):
        return sum(row[column] for row in rows[:50])

    assert sum_held_out(sharded, "score") == pytest.approx(
        sum_held_out(unsharded, "score"), rel=0.005
    )
    assert sum_held_out(sharded, "score") > 0.95 * sum_held_out(
        sharded, "unigram_score"
    )


def test_skewed_bigram_is_balanced_across_shards(spark, sample_everything):
    keys_df = spark.range(2000).select(
        F.xxhash64("id").alias("key"), F.lit(True).alias("training")
    )
    shards_df = bigram_shards.partition_into_shards(
        keys_df.withColumn("text", F.concat(F.lit("la " * 50), "key")), 8, 2**16
    )
    sizes = [
        len(bigram_shards.ShardTokens(*unpack(packed)).pairs)
        for packed in values(shards_df, "uses")
    ]
    assert sum(sizes) == 2000 * 52 and max(sizes) < 1.3 * sum(sizes) / 8


def test_scores_do_not_depend_on_partitioning(spark):
    rng = random.Random(2)
    docs = documents(spark, [" ".join(rng.choices("abcdef", k=40)) for _ in range(60)])
    original_scores, repartitioned_scores = (
        values(score_language_model(df, F.lit(True), FAST_SAMPLER, 2_000), "score")
        for df in (docs, docs.repartition(3))
    )
    assert original_scores == pytest.approx(repartitioned_scores, rel=1e-12)


def test_handles_edge_case_rows(spark):
    docs = edge_case_documents(spark)
    is_training = F.col("doc_id") < 5
    training_texts = [
        text
        for doc_id, text, *_ in edge_case_rows()
        if doc_id is not None and doc_id < 5
    ]
    scored_df = score_language_model(docs, is_training, FAST_SAMPLER).where(
        "score < 0 AND perplexity < 1e9"
    )
    expected = sort_nulls_first(
        (doc_id, *reference_unigram_stats(text, training_texts))
        for doc_id, text, *_ in edge_case_rows()
    )
    stats = collect_sorted_tuples(
        scored_df, "doc_id", "n_tokens", "n_known", "train_tokens", "unigram_score"
    )
    assert stats == [(*row[:-1], pytest.approx(row[-1])) for row in expected]

    untrained_df = score_language_model(
        documents(spark, ["a b"]), F.lit(False), FAST_SAMPLER
    )
    assert collect_sorted_tuples(untrained_df, "n_known", "unigram_score", "score") == [
        (0, 0, 0)
    ]
    assert score_language_model(docs.limit(0), is_training, FAST_SAMPLER).isEmpty()
