"""Candidate generation for the Jaccard join: group shingle sets so that every similar pair shares a group.

1. Deduplicate identical sets before the shuffle.
2. Count the subsets of all segments. Most sets have enough unique subsets to rule out any match.
3. Shard the remaining sets and index them by their subsets and one-deletion neighbourhoods.
4. Choose the posting lists each set probes, allocating its probe budget by the exact list lengths.
5. Label each probed list by its most popular set, merging the many lists that near-duplicates share into one group.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from quotelake.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
    sum_by_group,
)
from quotelake.llm.batches import add_columns
from quotelake.llm.exchange import MESSAGE_SCHEMA, Inbox, combine_by_key, scatter
from quotelake.llm.segments import SegmentIndex, Segments
from quotelake.llm.storage import (
    broadcast_if_small,
    partition_by_shard,
    materialize,
    materialize_shards,
)
from quotelake.llm.words import TokenizedTexts

_CANDIDATES_SCHEMA = "set_id string, copies long, size long, shingles array<long>, rank long, groups array<long>, probed array<long>"


@dataclass(frozen=True)
class Similarity:
    """Two texts match if their sets of ``width``-word shingles have a Jaccard index of at least ``threshold``."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "The width must be at least 1, and the threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, for exact comparisons."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def shingle_sets(
        self, texts: pa.Array
    ) -> tuple[list[str | None], np.ndarray, np.ndarray]:
        """Return each text's 128-bit set digest (null if empty), the set sizes and the flattened 64-bit shingles."""
        shingles, text_indices = TokenizedTexts.of(pc.ascii_lower(texts)).shingles(
            self.width
        )
        offsets = lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))
        for hashes in np.split(shingles, offsets[1:-1]):
            hashes.sort()
        distinct = run_start_mask(shingles, text_indices)
        shingles = shingles[distinct]
        sizes = np.bincount(text_indices[distinct], minlength=len(texts))
        sets = np.split(shingles, lengths_to_offsets(sizes)[1:-1])
        return (
            [
                xxhash.xxh3_128_hexdigest(hashes) if len(hashes) else None
                for hashes in sets
            ],
            sizes,
            shingles,
        )


def identify_sets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``row``, ``set_id`` and ``size`` for each input ``row`` and ``text``."""
    columns = "set_id string, size long"
    with_set_ids = add_columns(
        texts, F.col("text"), columns, lambda batch: similarity.shingle_sets(batch)[:2]
    )
    return materialize(with_set_ids.drop("text"), "documents")


def find_candidates(
    texts: DataFrame, num_tokens: int, similarity: Similarity, shard_entries: int
) -> DataFrame:
    """Return one row per distinct set that shares a group with another. ``num_tokens`` is the sum of all set sizes.

    The columns are ``set_id``, its number of ``copies``, ``size``, ``shingles``, the ``groups`` it belongs to, the
    subset of those it has ``probed``, and ``rank``, the id of the group it would lead. For any two similar sets, each
    has probed a group that contains the other.
    """
    # A set has up to two postings, each with slightly more than (1 - t) / t segments per token.
    num_segments = 2 * num_tokens * (1 / similarity.threshold - 1)
    prefiltered = materialize(
        _prefilter_sets(
            texts,
            similarity,
            _shard_count(num_segments + num_tokens / 100, shard_entries),
        ),
        "suspects",
    )
    num_shards = _shard_count(
        2 * (prefiltered.agg(F.sum("size")).first()[0] or 0), shard_entries
    )

    def compute_shingles(batch: pa.Array) -> list[pa.Array]:
        _, sizes, shingles = similarity.shingle_sets(batch)
        return [to_list_array(shingles.view(np.int64), sizes)]

    selected = texts.join(broadcast_if_small(prefiltered), "row")
    selected = partition_by_shard(
        selected.withColumn("shard", _shard_id(num_shards)), num_shards
    ).dropDuplicates(["shard", "set_id"])
    sets = add_columns(
        selected, F.col("text"), "shingles array<long>", compute_shingles
    ).drop("row", "text")
    return materialize(
        _assign_candidate_groups(
            materialize_shards(sets, "sets", num_shards), similarity.ratio, num_shards
        ),
        "candidates",
    )


def _shard_count(num_entries: float, shard_entries: int) -> int:
    return max(1, math.ceil(num_entries / shard_entries))


def _shard_id(num_shards: int) -> Column:
    return F.pmod(F.xxhash64("set_id"), F.lit(num_shards)).cast("int")


def _flatten_to_uint64(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().view(np.uint64)


def _prefilter_sets(
    texts: DataFrame, similarity: Similarity, num_shards: int
) -> DataFrame:
    """Return the distinct sets that may match another set, each with one representative ``row``."""

    def compute_signatures(batch: pa.Array) -> tuple:
        set_ids, sizes, shingles = similarity.shingle_sets(batch)
        nonempty = np.flatnonzero(sizes)
        segments = Segments.of(sizes[nonempty], similarity.ratio)
        subsets = segments.contents(shingles, sizes[nonempty])[0].view(np.int64)
        return (
            set_ids,
            sizes,
            to_list_array(
                subsets,
                sum_by_group(nonempty[segments.sets], segments.counts, len(sizes)),
            ),
        )

    def count_subsets(sets: pa.Table) -> pa.Table:
        keys, counts = np.unique(
            _flatten_to_uint64(sets["subsets"]), return_counts=True
        )
        return scatter(
            sets["shard"][0].as_py(), num_shards, keys, counts.astype(np.int32)
        )

    def filter_sets(sets: pa.Table, responses: pa.Table) -> pa.Table:
        [counts], (_, inverse) = Inbox(responses).arrays, np.unique(
            _flatten_to_uint64(sets["subsets"]), return_inverse=True
        )
        candidate_indices = Segments.of(
            sets["size"].to_numpy(), similarity.ratio
        ).may_have_partners(counts[inverse])
        return (
            sets.select(arrow_schema.names).take(candidate_indices).cast(arrow_schema)
        )

    signatures = add_columns(
        texts,
        F.col("text"),
        "set_id string, size long, subsets array<long>",
        compute_signatures,
    )
    distinct = signatures.groupBy("set_id").agg(
        F.count("*").alias("copies"),
        *(F.first(name).alias(name) for name in ("size", "row", "subsets")),
    )
    schema = distinct.drop("subsets").schema.toNullable()
    arrow_schema = to_arrow_schema(schema)
    # The count and filter passes reuse the same shuffle.
    by_shard = partition_by_shard(
        distinct.where(F.col("size") > 0).withColumn("shard", _shard_id(num_shards)),
        num_shards,
    ).groupBy("shard")
    subset_counts = combine_by_key(
        by_shard.applyInArrow(count_subsets, MESSAGE_SCHEMA), np.add
    )
    return by_shard.cogroup(subset_counts.groupBy("recipient")).applyInArrow(
        filter_sets, schema
    )


def _assign_candidate_groups(
    sets: DataFrame, threshold: Fraction, num_shards: int
) -> DataFrame:
    def build_index(shard: pa.Table) -> SegmentIndex:
        return SegmentIndex(
            _flatten_to_uint64(shard["shingles"]), shard["size"].to_numpy(), threshold
        )

    def plan_probes(shard: pa.Table, lengths: pa.Table) -> tuple[np.ndarray, ...]:
        """Return the set ranks, distinct posting list keys, and each entry's list index, set index and probe flag."""
        shard_index, (subset_lengths, deletion_lengths) = (
            build_index(shard),
            Inbox(lengths).arrays,
        )
        tie_breaks = np.array(
            [int(set_id[:13], 16) for set_id in shard["set_id"].to_pylist()]
        )
        ranks = (32 * shard_index.popularity(subset_lengths)).astype(
            np.int64
        ) << 52 | tie_breaks
        keys, set_indices, is_probe = shard_index.entries(
            subset_lengths, deletion_lengths
        )
        return ranks, *np.unique(keys, return_inverse=True), set_indices, is_probe

    def count_postings(shard: pa.Table) -> pa.Table:
        shard_index = build_index(shard)
        return scatter(
            shard["shard"][0].as_py(),
            num_shards,
            shard_index.keys,
            *shard_index.list_lengths(),
        )

    def propose_leaders(shard: pa.Table, lengths: pa.Table) -> pa.Table:
        ranks, keys, key_indices, set_indices, is_probe = plan_probes(shard, lengths)
        leaders = np.zeros(len(keys), np.int64)
        np.maximum.at(leaders, key_indices, ranks[set_indices])
        return scatter(
            shard["shard"][0].as_py(),
            num_shards,
            keys,
            leaders,
            sum_by_group(key_indices, is_probe, len(keys)),
        )

    def assign_groups(shard: pa.Table, responses: pa.Table) -> pa.Table:
        ranks, keys, key_indices, set_indices, is_probe = plan_probes(
            shard, responses.filter(~pc.field("is_claim"))
        )
        leaders, probe_counts = (
            Inbox(responses.filter(pc.field("is_claim"))).arrays
            if len(keys)
            else np.empty((2, 0), int)
        )

        def collect_groups(entry_mask: np.ndarray) -> pa.Array:
            pairs = pa.table(
                {
                    "set": set_indices[entry_mask],
                    "group": leaders[key_indices[entry_mask]],
                }
            )
            pairs = (
                pairs.group_by(["set", "group"], use_threads=False)
                .aggregate([])
                .sort_by("set")
            )
            return to_list_array(
                pairs["group"].to_numpy(),
                np.bincount(pairs["set"].to_numpy(), minlength=len(shard)),
            )

        groups = collect_groups(probe_counts[key_indices] > 0)
        shard = shard.select(["set_id", "copies", "size", "shingles"]).append_column(
            "rank", pa.array(ranks)
        )
        shard = shard.append_column("groups", groups).append_column(
            "probed", collect_groups(is_probe)
        )
        return shard.filter(pc.greater(pc.list_value_length(groups), 0))

    by_shard = sets.groupBy("shard")
    lengths = materialize(
        combine_by_key(by_shard.applyInArrow(count_postings, MESSAGE_SCHEMA), np.add),
        "lengths",
    )
    list_leaders = combine_by_key(
        by_shard.cogroup(lengths.groupBy("recipient")).applyInArrow(
            propose_leaders, MESSAGE_SCHEMA
        ),
        np.maximum,
    )
    responses = lengths.withColumn("is_claim", F.lit(False)).union(
        list_leaders.withColumn("is_claim", F.lit(True))
    )
    return by_shard.cogroup(responses.groupBy("recipient")).applyInArrow(
        assign_groups, _CANDIDATES_SCHEMA
    )
