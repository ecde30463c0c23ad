"""Test source mixing: per-source targets, word blocks and index permutations."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quotelake.llm.mixing import Mixer, permute, weights_by_name, round_robin_weights
from quotelake.session import temporary_settings
from tests.builders import (
    LARGE_DATA_SETTINGS,
    collect_dicts,
    collect_sorted_tuples,
    values,
)
from tests.llm.corpus import documents, edge_case_documents, edge_case_rows, split_words

MIXER = Mixer(volume=1.5, max_epochs=2, block_words=16, shard_blocks=40)
WEIGHTS = (5, 2, 1)


@pytest.fixture(scope="module")
def docs(spark):
    """Build a skewed corpus with half its rows in one source. Each word encodes its document ID and position."""
    rng = random.Random(1)
    texts = [
        " ".join(f"{i}:{position}" for position in range(rng.randrange(90)))
        for i in range(400)
    ]
    return documents(
        spark, texts, sources=("hot", "B", "hot", None, "hot", "a", "hot", "é")
    )


@pytest.fixture(scope="module")
def mix(docs):
    return MIXER.mix(docs, round_robin_weights(WEIGHTS))


def reference_mix_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: WEIGHTS[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while True:
        words_per_weight = (
            1.5 * sum(source_sizes.values()) - sum(targets.values())
        ) / sum(weights.values())
        capped_sources = [
            source
            for source in weights
            if words_per_weight * weights[source] > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            del weights[source]


def assert_targets_are_met(mix):
    rows = collect_dicts(mix.taken())
    source_sizes = Counter()
    sampled_words = Counter()
    for row in rows:
        source_sizes[row["source"]] += row["size"]
        sampled_words[row["source"]] += row["taken"]
    targets = reference_mix_targets(source_sizes)
    for row in rows:
        assert (row["source_size"], row["target"]) == (
            source_sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert (
            abs(sampled_words[row["source"]] - row["target"]) <= 0.5
            and row["taken"] <= 2 * row["size"]
        )
    return rows


@pytest.mark.parametrize("size", [1, 2, 7, 64, 1000])
def test_permute_returns_key_dependent_permutation(spark, size):
    permuted_df = spark.range(size).select(
        "id", *(permute(F.col("id"), F.lit(size), F.lit(key)) for key in (1, 2))
    )
    original, first, second = zip(*collect_sorted_tuples(permuted_df), strict=True)
    assert sorted(first) == sorted(second) == list(original)
    assert size < 7 or len({original, first, second}) == 3


def test_every_source_meets_its_target(mix):
    assert len(assert_targets_are_met(mix)) == 400


def test_blocks_documents_and_word_counts_are_consistent(mix):
    blocks = collect_dicts(mix.blocks())
    word_counts = Counter(word for block in blocks for word in block["words"])
    assert word_counts == Counter(
        word for text in values(mix.documents(), "text") for word in split_words(text)
    )
    assert Counter(
        int(word.split(":")[0]) for word in word_counts.elements()
    ) == Counter(dict(collect_sorted_tuples(mix.taken(), "doc_id", "taken")))
    assert max(word_counts.values()) == 2
    # Only the last block of each epoch over a source can be partial.
    assert (
        max(
            Counter(
                block["source"]
                for block in blocks
                if len(block["words"]) != MIXER.block_words
            ).values()
        )
        <= 2
    )


def test_source_counts_per_shard_are_multinomial(spark):
    docs = documents(spark, ["word " * 100] * 400, sources=("a", "b"))
    mix = Mixer(volume=0.5, block_words=1, shard_blocks=100).mix(
        docs, weights_by_name({"a": 3, "b": 1})
    )
    shards_df = (
        mix.pieces.where("shard < 190")
        .groupBy("shard")
        .agg(F.count("*"), F.count_if(F.col("pool")[0] == "a"))
    )
    _, sizes, counts = zip(*collect_sorted_tuples(shards_df), strict=True)
    assert set(sizes) == {100}
    assert statistics.mean(counts) == pytest.approx(75, abs=1)
    assert statistics.variance(counts) == pytest.approx(100 * 0.75 * 0.25, rel=0.3)


def test_mix_is_deterministic_regardless_of_partitioning(spark, docs, mix):
    with temporary_settings(spark, LARGE_DATA_SETTINGS):
        rerun_blocks = collect_sorted_tuples(
            MIXER.mix(docs.repartition(3), round_robin_weights(WEIGHTS)).blocks()
        )
    assert rerun_blocks == collect_sorted_tuples(mix.blocks())


def test_source_without_weight_is_excluded_even_when_others_are_exhausted(spark):
    mix = MIXER.mix(
        documents(spark, ["a b", "c " * 99], sources=("x", "y")),
        weights_by_name({"x": 1}),
    )
    assert collect_sorted_tuples(mix.taken(), "doc_id", "target", "taken") == [
        (0, 4, 4),
        (1, 0, 0),
    ]


def test_handles_edge_case_rows(spark):
    docs = edge_case_documents(spark)
    mixer = Mixer(volume=1.5)
    mix = mixer.mix(docs, round_robin_weights(WEIGHTS))
    rows = assert_targets_are_met(mix)
    mixed_df = mix.documents()
    assert len(rows) == len(edge_case_rows()) and mixed_df.columns == docs.columns
    assert sum(len(split_words(text)) for text in values(mixed_df, "text")) == sum(
        row["taken"] for row in rows
    )

    assert values(
        mixer.mix(documents(spark, [None, ""]), round_robin_weights(WEIGHTS)).taken(),
        "taken",
    ) == [0, 0]
    assert mixer.mix(docs.limit(0), round_robin_weights(WEIGHTS)).documents().isEmpty()


def test_heavily_duplicated_row_is_spread_across_partitions(spark, at_scale):
    num_copies = 6000
    docs = spark.range(num_copies).selectExpr(
        "CAST(NULL AS long) AS doc_id", "'one two  three' AS text", "'web' AS source"
    )
    mix = Mixer(volume=2, block_words=30).mix(docs, weights_by_name({"web": 1}))
    mixed_rows = (
        mix.documents().select("text", F.spark_partition_id().alias("task")).collect()
    )
    assert Counter(row.text for row in mixed_rows) == {"one two  three": 2 * num_copies}
    assert max(Counter(row.task for row in mixed_rows).values()) < len(mixed_rows) / 3
    assert [row.words for row in mix.blocks().collect()] == [
        ["one", "two", "three"] * 10
    ] * (2 * num_copies // 10)
