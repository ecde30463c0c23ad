"""An exact self-join of documents on the Jaccard index of their word shingles.

Candidates come from a pigeonhole partition of the token universe, which has no false negatives, and are verified
against the full sets. Shingles are compared by 64-bit hashes.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.batches import temp_column_name, sanitize_text
from quotelake.llm.jaccard_candidates import Similarity, find_candidates, identify_sets
from quotelake.llm.jaccard_verification import JaccardVerifier
from quotelake.llm.storage import materialize
from quotelake.operators.components import connected_components
from quotelake.operators.frames import union_all
from quotelake.operators.lookup import lookup_join


def _row_key() -> Column:
    """Build a composite key that distinguishes rows even if their ids are null or duplicated."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


@dataclass(frozen=True)
class JaccardJoin:
    """A similarity self-join over a table of documents.

    Each document is represented by its set of distinct shingles, with A-Z lowercased. A text shorter than the shingle
    width yields one shingle; a null or wordless text yields none and matches nothing. The threshold is inclusive.
    Every row counts as a document, so duplicate rows are copies of each other, and rows with a null id match like any
    other. Columns other than ``doc_id`` and ``text`` are ignored, and an empty table gives empty results.
    """

    docs: DataFrame
    sets: DataFrame
    verifier: JaccardVerifier

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        similarity: Similarity = Similarity(),
        shard_entries: int = 2 * 10**6,
        block_tokens: int = 2**19,
    ) -> Self:
        """Generate candidates. A task holds about ``shard_entries`` signatures, or two blocks of ``block_tokens``."""
        texts = docs.select(_row_key().alias("row"), sanitize_text().alias("text"))
        sets = identify_sets(texts, similarity)
        candidates = find_candidates(
            texts, sets.agg(F.sum("size")).first()[0] or 0, similarity, shard_entries
        )
        return cls(
            docs, sets, JaccardVerifier(candidates, similarity.ratio, block_tokens)
        )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` (count of other matching rows) per row.

        ``component_id`` is the smallest id in the connected component, and is null only if all of its ids are null.
        """
        edges = materialize(self.verifier.counted_forest(), "links")
        classes = self._classes(edges, edges.select("set_id", "links"))
        component_ids = materialize(
            classes.groupBy("root").agg(F.min("first_id").alias("component_id")),
            "components",
        )
        labelled = lookup_join(classes, component_ids, ["root"], spread_by=["set_id"])
        return lookup_join(self.sets, labelled, ["set_id"], spread_by=["row"]).select(
            "row.doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("component_id", "row.doc_id").alias("component_id"),
            F.coalesce(F.col("links") - 1, F.lit(0)).alias("n_links"),
        )

    def pairs(self) -> DataFrame:
        """Return each match between distinct sets once: ``set_id``, ``other``, ``jaccard``. See :meth:`membership`."""
        return self.verifier.pairs()

    def membership(self) -> DataFrame:
        """Return each row's ``doc_id`` and the ``set_id`` it shares with its copies (null if it has no shingles)."""
        return self.sets.select("row.doc_id", "set_id")

    def one_of_each(self) -> DataFrame:
        """Deduplicate the input, keeping the row with the smallest id per component and one copy of repeated rows."""
        representatives = (
            self._classes(self.verifier.forest())
            .groupBy("root")
            .agg(F.min("first")["row"].alias("row"))
        )
        retained_keys = representatives.select("row").union(
            self.sets.where(F.col("set_id").isNull()).select("row")
        )
        key_col = temp_column_name(self.docs, "row")
        return (
            self.docs.withColumn(key_col, _row_key())
            .dropDuplicates([key_col])
            .join(retained_keys.toDF(key_col), key_col, "semi")
            .drop(key_col)
        )

    def _classes(self, edges: DataFrame, *link_counts: DataFrame) -> DataFrame:
        """Return each distinct set's component ``root``, ``first`` row and ``links`` (own plus matching row count)."""
        sort_key = F.struct(F.col("row.doc_id").isNull().alias("no_id"), "row").alias(
            "first"
        )
        rows = self.sets.where(F.col("set_id").isNotNull()).select(
            "set_id", sort_key, F.lit(1).alias("links")
        )
        roots = connected_components(edges, "set_id", "other").withColumnRenamed(
            "node", "set_id"
        )
        classes = union_all([rows, roots, *link_counts]).groupBy("set_id")
        classes = classes.agg(
            F.min("first").alias("first"),
            F.min("root").alias("root"),
            F.sum("links").alias("links"),
        )
        derived_columns = {
            "root": F.coalesce("root", "set_id"),
            "first_id": F.col("first.row.doc_id"),
        }
        return materialize(classes.withColumns(derived_columns), "classes")
