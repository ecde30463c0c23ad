"""Exact verification of candidate groups, in tiles of bounded size.

A tile compares a block of a group's probing sets with a block of its members, so large groups are split across tasks.
Intersection sizes within a tile are computed as a matrix product, so candidate pairs are never materialized as rows.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from quotelake.llm.arrays import parent_indices, sum_by_group
from quotelake.llm.storage import materialize
from quotelake.operators.lookup import lookup_join

# Each set counts as at least 1 / SETS_PER_BLOCK of a block, which bounds the dimensions of a tile's matrix.
SETS_PER_BLOCK = 1024
MAX_CHUNK_CELLS = 2**22


@dataclass(frozen=True)
class JaccardVerifier:
    """Compares the sets from ``find_candidates``, holding about ``block_tokens`` shingles per side at a time."""

    candidates: DataFrame
    threshold: Fraction
    block_tokens: int

    def pairs(self) -> DataFrame:
        """Return each matching pair of sets once: ``set_id``, ``other`` and their ``jaccard`` index."""
        return self._pairs(
            self._tiles(self._members().withColumn("party", F.col("set_id")))
        ).drop("group")

    def counted_forest(self) -> DataFrame:
        """Return edges (``set_id``, ``other``) spanning the match graph. ``links`` sums to a set's matching rows."""
        return self._forest(
            self._tiles(self._members().withColumn("party", F.col("set_id")))
        )

    def forest(self) -> DataFrame:
        """Return spanning edges without match counts, which avoids comparing sets that are already connected.

        Every member is first compared with its group's leader. Sets matching the same leader share a ``party`` label,
        and only sets with different labels are then compared. Near-duplicates of one original thus take linear work.
        """
        members = self._members()
        is_leader = F.col("rank") == F.col("group")
        stars = members.withColumns(
            {
                "probes": is_leader,
                "party": F.when(is_leader, "leader").otherwise("member"),
            }
        )
        stars = materialize(
            self._pairs(self._tiles(stars, each_pair_once=False)), "stars"
        )

        label_format = "%019d%s"
        hubs = (
            stars.groupBy("other")
            .agg(F.max(F.format_string(label_format, "group", "set_id")))
            .toDF("set_id", "hub")
        )
        cluster_label = F.greatest(
            "hub", F.format_string(label_format, "rank", "set_id")
        )
        clustered = materialize(
            members.join(hubs, "set_id", "left").withColumn("party", cluster_label),
            "parties",
        )
        return stars.select("set_id", "other").union(
            self._forest(self._tiles(clustered)).drop("links")
        )

    def _members(self) -> DataFrame:
        members = self.candidates.select(
            "set_id", "size", "rank", "probed", F.explode("groups").alias("group")
        )
        return members.withColumn(
            "probes", F.array_contains("probed", F.col("group"))
        ).drop("probed")

    def _tiles(self, members: DataFrame, each_pair_once: bool = True) -> GroupedData:
        """Co-locate each probing member with the members of its group whose ``party`` sorts after its own."""
        block_fraction = F.greatest(
            F.col("size") / self.block_tokens, F.lit(1 / SETS_PER_BLOCK)
        )
        cluster_sizes = members.groupBy("group", "party").agg(
            F.sum(F.least(block_fraction, F.lit(1))).alias("blocks"),
            F.sum(
                F.when(F.col("probes"), F.least(block_fraction, F.lit(1))).otherwise(0)
            ).alias("probing"),
        )
        # Nothing sorts after the last ``party``, so exclude it from the probe side.
        last_cluster = F.max(F.struct("party", "probing"))
        grids = cluster_sizes.groupBy("group").agg(
            last_cluster["party"].alias("last_party"),
            F.ceil(F.sum("probing") - last_cluster["probing"]).alias("rows"),
            F.ceil(F.sum("blocks")).alias("columns"),
        )
        grids = materialize(grids.where(F.col("rows") > 0), "grids")

        row, column = (
            F.pmod(F.xxhash64("set_id"), F.col(dimension))
            for dimension in ("rows", "columns")
        )
        is_probe = F.col("probes") & (F.col("party") < F.col("last_party"))
        column_tiles = F.transform(
            F.sequence(F.lit(0), F.col("rows") - 1),
            lambda i: i * F.col("columns") + column,
        )
        row_tiles = F.sequence(row * F.col("columns"), (row + 1) * F.col("columns") - 1)
        assignments = (
            lookup_join(
                members, grids, ["group"], spread_by=["set_id"], keep_unmatched=False
            )
            .withColumn(
                "tile",
                F.explode(
                    F.when(is_probe, F.array_union(column_tiles, row_tiles)).otherwise(
                        column_tiles
                    )
                ),
            )
            .withColumn("is_left", is_probe & (F.expr("tile div columns") == row))
            .withColumn("is_right", F.col("tile") % F.col("columns") == column)
            .select("group", "tile", "set_id", "party", "is_left", "is_right")
        )
        # A pair found in several groups is emitted only by the highest, so each set carries its higher group ids.
        higher_groups = {
            name: F.filter(
                name, lambda group: (group > F.col("group")) & F.lit(each_pair_once)
            )
            for name in ("groups", "probed")
        }
        return (
            assignments.join(self.candidates.hint("merge"), "set_id")
            .withColumns(higher_groups)
            .groupBy("group", "tile")
        )

    def _pairs(self, tiles: GroupedData) -> DataFrame:
        threshold = self.threshold

        def list_pairs(tile: pa.Table) -> pa.Table:
            left, right, jaccard = _find_similar_pairs(tile, threshold)
            pairs = tile.select(["group", "set_id"]).take(left)
            return pairs.append_column(
                "other", tile["set_id"].take(right)
            ).append_column("jaccard", pa.array(jaccard))

        return tiles.applyInArrow(
            list_pairs, "group long, set_id string, other string, jaccard double"
        )

    def _forest(self, tiles: GroupedData) -> DataFrame:
        threshold = self.threshold

        def build_spanning_forest(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("set_id")
            left, right, _ = _find_similar_pairs(tile, threshold)
            src = np.concatenate([left, right])
            dst = np.concatenate([right, left])
            link_counts = sum_by_group(src, tile["copies"].to_numpy()[dst], len(tile))
            roots = _find_component_roots(src, dst, len(tile))
            matched = np.flatnonzero(link_counts)
            ids = tile["set_id"]
            return pa.table(
                {
                    "set_id": ids.take(matched),
                    "other": ids.take(roots[matched]),
                    "links": link_counts[matched],
                }
            )

        return tiles.applyInArrow(
            build_spanning_forest, "set_id string, other string, links long"
        )


def _find_similar_pairs(
    tile: pa.Table, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and Jaccard similarities of the matching pairs assigned to a tile."""
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )
    sizes = tile["size"].to_numpy()
    clusters = pc.rank(tile["party"], tiebreaker="dense").to_numpy()
    overlap = _count_intersections(tile["shingles"], left, right)
    union = sizes[left, None] + sizes[right] - overlap
    is_match = (overlap * threshold.denominator >= union * threshold.numerator) & (
        clusters[left, None] < clusters[right]
    )
    if is_match.any():
        higher_groups = pa.chunked_array(tile["probed"].chunks + tile["groups"].chunks)
        is_match &= _count_intersections(higher_groups, left, right + len(tile)) == 0
    rows, columns = np.nonzero(is_match)
    return left[rows], right[columns], overlap[is_match] / union[is_match]


def _count_intersections(
    sets: pa.ChunkedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each left set with each right set. Not valid for a set paired with itself."""
    elements = (
        pc.list_flatten(sets).combine_chunks().dictionary_encode().indices.to_numpy()
    )
    is_shared = np.bincount(elements) > 1
    set_indices = parent_indices(pc.list_value_length(sets).to_numpy())[
        is_shared[elements]
    ]
    columns = (np.cumsum(is_shared) - 1)[elements[is_shared[elements]]]

    overlap = np.zeros((len(left), len(right)), np.int64)
    chunk_width = max(1, MAX_CHUNK_CELLS // len(sets))
    for start in range(0, is_shared.sum(), chunk_width):
        in_chunk = (columns >= start) & (columns < start + chunk_width)
        incidence = np.zeros(
            (len(sets), min(chunk_width, is_shared.sum() - start)), np.float32
        )
        incidence[set_indices[in_chunk], columns[in_chunk] - start] = 1
        overlap += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlap


def _find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    return roots
