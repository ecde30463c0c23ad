"""Test the pigeonhole-based Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from quotelake.llm.arrays import mix
from quotelake.llm.jaccard_join import JaccardJoin, Similarity
from quotelake.llm.segments import SegmentIndex, Segments
from tests.builders import collect_sorted_tuples, values
from tests.llm.corpus import (
    documents,
    split_lowercase_words,
    edge_case_documents,
    generate_text,
)


def generate_near_duplicates(rng, count, lengths):
    """Generate word lists by applying a few edits to earlier ones, so that many pairs fall near any threshold."""
    word_lists = [generate_text(rng, length).split() for length in lengths]
    while len(word_lists) < count:
        words = list(rng.choice(word_lists))
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randrange(2)] = generate_text(
                rng, rng.randrange(3)
            ).split()
        word_lists.append(words)
    return word_lists


def shingles(text, width):
    words = split_lowercase_words(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(sets, threshold):
    pairs = itertools.permutations(enumerate(sets), 2)
    return {
        (i, j)
        for (i, a), (j, b) in pairs
        if a and len(a & b) >= Fraction(str(threshold)) * len(a | b)
    }


def reference_connected_components(num_nodes, edges):
    roots = list(range(num_nodes))
    while updates := [(i, j) for i, j in edges if roots[j] < roots[i]]:
        for i, j in updates:
            roots[i] = min(roots[i], roots[j])
    return roots


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8, 0.9, 1.0])
def test_similar_sets_probe_each_others_posting_lists(threshold):
    rng = random.Random(threshold)
    word_lists = generate_near_duplicates(rng, 500, [1, 3, 8, 12, 18, 27, 41, 62])
    word_ids = {
        word: i
        for i, word in enumerate(
            sorted({word for words in word_lists for word in words})
        )
    }
    sets = [{word_ids[word] for word in words} for words in word_lists if words]
    tokens = mix(
        np.array([token for token_set in sets for token in token_set], np.uint64)
    )
    index = SegmentIndex(
        tokens, np.array(list(map(len, sets))), Fraction(str(threshold))
    )

    index_keys = defaultdict(set)
    probe_keys = defaultdict(set)
    for key, set_id, is_probe in zip(
        *index.entries(*index.list_lengths()), strict=True
    ):
        index_keys[set_id].add(key)
        probe_keys[set_id].update([key] if is_probe else [])
    similar_pairs = brute_force_similar_pairs(sets, threshold)
    assert similar_pairs and all(
        probe_keys[i] & index_keys[j] for i, j in similar_pairs
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(9, 10)])
def test_prefilter_keeps_set_and_largest_similar_superset_at_every_size(threshold):
    rng, sets = np.random.default_rng(1), []
    for size in [*range(1, 150)] * 20:
        superset = rng.integers(0, 2**64, int(size / threshold), np.uint64)
        sets += [superset, superset[:size]]
    sizes = np.array(list(map(len, sets)))
    segments = Segments.of(sizes, threshold)
    _, inverse, counts = np.unique(
        segments.contents(np.concatenate(sets), sizes)[0], False, True, True
    )
    assert len(segments.may_have_partners(counts[inverse])) == len(sets)


def test_allocation_prefers_one_deletion_neighbourhoods_to_long_posting_lists():
    segments = Segments(
        sets=np.array([0]),
        allowances=np.array([3]),
        bands=np.array([0]),
        counts=np.array([5]),
    )
    assert segments.allocate(
        np.array([0, 900, 1, 900, 2]), np.array([3, 0, 800, 0, 4])
    ).tolist() == [2, 0, 1, 0, 1]


@pytest.mark.parametrize(("width", "threshold"), [(3, 0.9), (5, 0.8)])
def test_join_matches_brute_force_across_shards_and_tiles(
    spark, at_scale, width, threshold
):
    rng = random.Random(width)
    texts = [
        " ".join(words)
        for words in generate_near_duplicates(rng, 400, [2, 11, 30, 43, 64, 95, 300])
    ]
    texts += [texts[6].upper()] * 200
    rng.shuffle(texts)
    sets = [shingles(text, width) for text in texts]
    edges = brute_force_similar_pairs(sets, threshold)
    roots = reference_connected_components(len(texts), edges)
    degrees = np.bincount([i for i, _ in edges], minlength=len(texts))

    join = JaccardJoin.of(
        documents(spark, texts),
        Similarity(width, threshold),
        shard_entries=8_000,
        block_tokens=3_000,
    )
    assert collect_sorted_tuples(join.components()) == [
        (i, len(shingle_set), roots[i], degrees[i])
        for i, shingle_set in enumerate(sets)
    ]
    assert values(join.one_of_each(), "doc_id") == sorted(set(roots))

    set_ids = dict(collect_sorted_tuples(join.membership()))
    set_pairs = {
        (set_ids[i], set_ids[j], len(sets[i] & sets[j]) / len(sets[i] | sets[j]))
        for i, j in edges
    }
    assert collect_sorted_tuples(join.pairs()) == sorted(
        pair for pair in set_pairs if pair[0] < pair[1]
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(letters)
        for letters in ("abcdefghij", "abcdefghi", "klmnopqrs", "klmnopqr")
    ]
    components_df = JaccardJoin.of(
        documents(spark, texts), Similarity(1, 0.9)
    ).components()
    assert collect_sorted_tuples(components_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_shared_boilerplate_produces_few_candidates(spark):
    rng = random.Random(1)
    boilerplate = generate_text(rng, 100)
    join = JaccardJoin.of(
        documents(
            spark, [f"{boilerplate} {generate_text(rng, 100)}" for _ in range(2000)]
        ),
        Similarity(3, 0.9),
    )
    assert join.verifier.candidates.where("size(probed) > 0").count() < 20


def test_handles_edge_case_rows(spark):
    docs = edge_case_documents(spark)
    join = JaccardJoin.of(docs)
    singletons = [(doc_id, doc_id, 0) for doc_id in (None, None, -(2**63), 1, 2, 3, 4)]
    expected = [*singletons, (4, 4, 2), (4, 4, 2), (5, 4, 2), (6, 6, 0), (7, 7, 0)]
    assert (
        collect_sorted_tuples(join.components(), "doc_id", "component_id", "n_links")
        == expected
    )
    deduped_df = join.one_of_each()
    assert deduped_df.columns == docs.columns and values(deduped_df, "doc_id") == [
        None,
        None,
        -(2**63),
        1,
        2,
        3,
        4,
        4,
        6,
        7,
    ]

    empty_join = JaccardJoin.of(docs.limit(0))
    assert empty_join.components().isEmpty() and empty_join.one_of_each().isEmpty()
