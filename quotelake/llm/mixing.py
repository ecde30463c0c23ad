"""Mix sources to target weights in blocks with a fixed word count, using only built-in Spark expressions.

1. Concatenate each source's documents in pseudorandom order and split the resulting stream into blocks.
2. For each output shard, sample the number of slots per source from a multinomial distribution.
3. Number each source's slots across all shards and map them to block indices, with a new permutation per epoch.
4. Join slots to blocks on source and block index.

Planning uses only document sizes; text is shuffled only when requested. All randomness comes from hashes of the data
and a seed, so results are deterministic across reruns and task retries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.statistics import sum_or_zero
from quotelake.llm.storage import materialize
from quotelake.llm.words import SPACE, WORD, split_words
from quotelake.operators.lookup import lookup_join

SHUFFLE_STEPS = 32
# Draws are equi-joined to sources on ``ticket`` buckets: one bucket per source, plus this many per shuffle partition.
CELLS_PER_PARTITION = 16


def weights_by_name(weights: Mapping[str | None, float]) -> Column:
    """Look up each source's weight by name, defaulting to zero for unlisted sources."""
    return F.coalesce(
        *(
            F.when(F.col("source").eqNullSafe(name), weight)
            for name, weight in weights.items()
        ),
        F.lit(0),
    )


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to sources sorted by code point, with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.lit(list(weights))[source_index % len(weights)]


def permute(index: Column, size: Column, key: Column) -> Column:
    """Permute ``index`` within ``[0, size)`` using a keyed swap-or-not shuffle (Hoang, Morris and Rogaway, 2012)."""

    def swap_or_not(position: Column, step: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, step), size) - position, size)
        return F.when(
            F.xxhash64(key, step, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(SHUFFLE_STEPS)), index.cast("long"), swap_or_not
    )


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _row_key() -> Column:
    return F.struct(
        F.col("doc_id"), F.xxhash64("source", F.lit(0), "text").alias("hash")
    )


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix. ``pool`` wraps the source in an array to form a null-safe join key."""

    docs: DataFrame
    sources: DataFrame
    """One row per source: ``pool``, ``source``, ``source_size``, ``weight`` and ``target``."""
    layout: DataFrame
    """One row per input row: ``pool``, ``row``, its ``size`` in words and its ``offset`` in the source's stream."""
    pieces: DataFrame
    """One row per ``shard``, ``slot`` and document: the layout columns, ``epoch``, ``first_word`` and ``n_words``."""

    def taken(self) -> DataFrame:
        """Return each input row's ID, size and source statistics, with the words ``taken`` across all epochs."""
        join_keys = ["pool", "offset", "size"]
        word_counts = self.pieces.groupBy(join_keys).agg(
            F.sum("n_words").alias("taken")
        )
        doc_stats = self.layout.join(word_counts, join_keys, "left").fillna(
            {"taken": 0}
        )
        doc_stats = lookup_join(
            doc_stats, self.sources, ["pool"], spread_by=["row"], key_source=self.layout
        )
        return doc_stats.select(
            "row.doc_id", "size", "source_size", "target", "taken", "source"
        )

    def blocks(self) -> DataFrame:
        """Return the mix as training blocks with ``shard``, ``slot``, ``source`` and ``words`` columns."""
        pieces = F.collect_list(F.struct(*self.pieces.columns)).alias("pieces")
        texts = self._with_input(
            self.pieces.groupBy("row", "offset").agg(pieces), F.col("text")
        )
        words = F.slice("words", F.col("first_word") + 1, F.col("n_words")).alias(
            "words"
        )
        return (
            texts.select(
                "pieces", F.explode(F.array(split_words(F.col("text")))).alias("words")
            )
            .select("words", F.inline("pieces"))
            .groupBy("shard", "slot", F.col("pool")[0].alias("source"))
            .agg(
                F.flatten(
                    F.sort_array(F.collect_list(F.struct("offset", words)))["words"]
                ).alias("words")
            )
        )

    def documents(self) -> DataFrame:
        """Return the mix in the input schema, with one row per sampled document per epoch.

        If an epoch samples only some of a document's blocks, ``text`` holds just those words, with original spacing.
        """
        doc_epochs = self.pieces.groupBy("row", "offset", "size", "epoch").agg(
            (F.sum("n_words") == F.col("size")).alias("whole"),
            F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias(
                "spans"
            ),
        )
        original = F.col("original")
        is_complete = F.col("whole")
        words_with_spacing = F.when(
            ~is_complete,
            F.regexp_extract_all(original["text"], F.lit(f"{WORD}{SPACE}*"), 0),
        )
        word_slices = F.transform(
            "spans",
            lambda span: F.slice("words", span["first_word"] + 1, span["n_words"]),
        )
        text = F.when(is_complete, original["text"]).otherwise(
            F.concat_ws("", F.flatten(word_slices))
        )
        return (
            self._with_input(doc_epochs, F.struct("*").alias("original"))
            .withColumn("words", F.explode(F.array(words_with_spacing)))
            .withColumn("original", original.withField("text", text))
            .select("original.*")
        )

    def _with_input(self, df: DataFrame, content: Column) -> DataFrame:
        """Join ``content`` from the input rows, spreading heavily duplicated rows by offset to avoid skew."""
        # Deduplication already sorts the text by row key, so broadcasting df would save nothing.
        unique_docs = (
            self.docs.select(_row_key().alias("row"), content)
            .dropDuplicates(["row"])
            .hint("merge")
        )
        return lookup_join(
            df,
            unique_docs,
            ["row"],
            spread_by=["offset"],
            keep_unmatched=False,
            key_source=self.layout,
        )


@dataclass(frozen=True)
class Mixer:
    """Configures and plans a weighted mix of sources.

    Args:
        volume: Size of the mix as a multiple of the total input word count.
        max_epochs: Maximum number of passes over any source. The excess is redistributed to other sources by weight.
    """

    volume: float = 1.0
    max_epochs: float = 2.0
    block_words: int = 2048
    shard_blocks: int = 4096
    seed: int = 0

    def mix(self, docs: DataFrame, weights: Column) -> MixPlan:
        """Build a mix plan for ``docs`` (``doc_id``, ``source``, ``text``).

        ``weights`` comes from ``weights_by_name`` or ``round_robin_weights``. Each source contributes its target,
        rounded to whole words. Null is treated as a separate source, and null or empty text contributes no words.
        Long documents span multiple blocks. Duplicate rows and rows with a null ID are treated as regular documents.
        Other columns are ignored, and empty input produces an empty mix.
        """
        size = F.size(split_words(F.col("text"))).cast("long")
        doc_sizes = materialize(
            docs.select(
                F.array("source").alias("pool"),
                _row_key().alias("row"),
                size.alias("size"),
            ),
            "sizes",
        )
        sources = materialize(self._targets(doc_sizes, weights), "sources")
        layout = materialize(self._lay_out(doc_sizes), "layout")
        pieces = self._cut(layout, self._fill(self._draw_counts(sources), sources))
        return MixPlan(
            docs,
            sources.select("pool", "source", "source_size", "weight", "target"),
            layout,
            pieces,
        )

    def _targets(self, doc_sizes: DataFrame, weights: Column) -> DataFrame:
        """Compute each source's target as its weight times a shared scale factor (``level``), limited by its cap.

        Uses water-filling: sort the sources by when they reach their caps, then take the highest level obtained by
        capping a prefix of them and distributing the remaining volume among the rest.
        """
        size = F.col("source_size")
        weight = F.col("weight")
        cap = self.max_epochs * size
        global_window = Window.partitionBy()
        size_per_weight = F.try_divide(size, weight)
        saturation_window = Window.orderBy(size_per_weight.asc_nulls_last(), "source")
        remaining_volume = self.volume * F.sum(size).over(global_window) - (
            F.sum(cap).over(saturation_window) - cap
        )
        remaining_weight = F.sum(weight).over(
            Window.orderBy(size_per_weight.desc_nulls_first(), F.desc("source"))
        )
        full_epochs = F.expr("quota div greatest(source_size, 1)")
        remainder = F.expr("quota % greatest(source_size, 1)")
        return (
            doc_sizes.groupBy("pool")
            .agg(F.col("pool")[0].alias("source"), F.sum("size").alias("source_size"))
            .withColumn("weight", F.greatest(weights.cast("double"), F.lit(0.0)))
            .withColumn("level", F.try_divide(remaining_volume, remaining_weight))
            .withColumn(
                "target",
                F.least(
                    cap,
                    weight * F.coalesce(F.max("level").over(global_window), F.lit(0.0)),
                ),
            )
            .withColumn("quota", F.least(F.round("target").cast("long"), F.floor(cap)))
            .withColumn("blocks", F.ceil(size / self.block_words))
            .withColumn(
                "slots",
                full_epochs * F.col("blocks") + F.ceil(remainder / self.block_words),
            )
            .withColumn(
                "first_ticket", F.sum("slots").over(saturation_window) - F.col("slots")
            )
        )

    def _lay_out(self, doc_sizes: DataFrame) -> DataFrame:
        """Add each row's ``offset`` using a range-partitioned prefix sum, to avoid summing a source in one task."""
        sort_key = F.shiftrightunsigned(F.xxhash64("row", F.lit(self.seed)), 32)
        bucketed_docs = doc_sizes.withColumn(
            "part", F.shiftright(sort_key * _shuffle_partitions(doc_sizes), 32)
        )
        totals = bucketed_docs.groupBy("pool", "part").agg(F.sum("size").alias("size"))

        def sum_preceding(window: Window) -> Column:
            return F.sum("size").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ) - F.col("size")

        starts = totals.select(
            "pool",
            "part",
            sum_preceding(Window.partitionBy("pool").orderBy("part")).alias("start"),
        )
        offset = F.col("start") + sum_preceding(
            Window.partitionBy("pool", "part").orderBy(sort_key, "row")
        )
        return bucketed_docs.join(starts, ["pool", "part"]).select(
            "pool", "row", "size", offset.alias("offset")
        )

    def _draw_counts(self, sources: DataFrame) -> DataFrame:
        """Sample the slot ``count`` for each ``shard`` and ``pool``.

        Each slot draws a uniform random integer (``ticket``), and each source owns a range as wide as its slot count,
        so the counts in a shard are multinomial. One extra shard covers any sampling shortfall for each source.
        """
        total_slots, source_count = sources.agg(
            sum_or_zero("slots"), F.count("*")
        ).first()
        bucket_width = (
            total_slots
            // (source_count + CELLS_PER_PARTITION * _shuffle_partitions(sources))
            + 1
        )
        sources = sources.where(F.col("slots") > 0).withColumn(
            "last_ticket", F.expr("first_ticket + slots - 1")
        )

        def to_bucket(column_name: str) -> Column:
            return F.expr(f"{column_name} div {bucket_width}")

        buckets = sources.withColumn(
            "cell",
            F.explode(F.sequence(to_bucket("first_ticket"), to_bucket("last_ticket"))),
        )
        draws = sources.sparkSession.range(total_slots).select(
            F.expr(f"id div {self.shard_blocks}").alias("shard"),
            F.pmod(F.xxhash64("id", F.lit(self.seed)), F.lit(total_slots)).alias(
                "ticket"
            ),
        )
        candidates = draws.withColumn("cell", to_bucket("ticket")).join(buckets, "cell")
        counts = (
            candidates.where("ticket BETWEEN first_ticket AND last_ticket")
            .groupBy("shard", "pool")
            .count()
        )
        return counts.union(
            sources.select(F.lit(-(-total_slots // self.shard_blocks)), "pool", "slots")
        )

    def _fill(self, counts: DataFrame, sources: DataFrame) -> DataFrame:
        """Assign each slot a ``block`` and the number of ``words`` to take, dropping draws beyond a source's quota."""
        cumulative = counts.withColumn(
            "drawn", F.sum("count").over(Window.partitionBy("pool").orderBy("shard"))
        )
        start = F.col("drawn") - F.col("count")
        stop = F.least("drawn", "slots")
        # A source's final block may be partial. Keep it last so the word count before any position is known.
        full_blocks = F.expr(f"source_size div {self.block_words}")
        permuted_index = permute(
            F.col("place"), full_blocks, F.xxhash64("pool", "epoch", F.lit(self.seed))
        )
        words_consumed = (
            F.col("epoch") * F.col("source_size") + F.col("place") * self.block_words
        )
        slot_window = Window.partitionBy("shard").orderBy(
            F.xxhash64("pool", "draw", F.lit(self.seed)), "pool", "draw"
        )
        return (
            cumulative.join(sources, "pool")
            .where(start < stop)
            # Each row explodes into many slots, so Spark must not size these partitions by their input.
            .repartition(_shuffle_partitions(counts), "shard", "pool")
            .withColumn("draw", F.explode(F.sequence(start, stop - 1)))
            .withColumns(
                {
                    "epoch": F.expr("draw div blocks"),
                    "place": F.col("draw") % F.col("blocks"),
                }
            )
            .withColumn(
                "block",
                F.when(F.col("place") < full_blocks, permuted_index).otherwise(
                    F.col("place")
                ),
            )
            .select(
                "shard",
                (F.row_number().over(slot_window) - 1).alias("slot"),
                "pool",
                "epoch",
                "block",
                F.least(F.lit(self.block_words), F.col("quota") - words_consumed).alias(
                    "words"
                ),
            )
        )

    def _cut(self, layout: DataFrame, slots: DataFrame) -> DataFrame:
        """Compute the word span of each document that overlaps each slot's block."""
        block_indices = F.expr(
            f"sequence(offset div {self.block_words}, (offset + size - 1) div {self.block_words})"
        )
        doc_blocks = layout.where(F.col("size") > 0).withColumn(
            "block", F.explode(block_indices)
        )
        block_start = F.col("block") * self.block_words
        start = F.greatest("offset", block_start)
        stop = F.least(F.col("offset") + F.col("size"), block_start + F.col("words"))
        span = (start - F.col("offset")).cast("int").alias("first_word"), (
            stop - start
        ).cast("int").alias("n_words")
        overlaps = doc_blocks.join(slots.hint("merge"), ["pool", "block"]).where(
            start < stop
        )
        return overlaps.select("shard", "slot", *layout.columns, "epoch", *span)
