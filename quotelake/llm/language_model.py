"""Document scoring with a hierarchical Pitman-Yor bigram model trained on the whole corpus.

In Chinese restaurant process terms, each context is a restaurant, and each of its tables adds one customer to a shared
parent restaurant whose base distribution is uniform over the vocabulary plus one unknown word. Each Gibbs sweep is one
Spark job: shards resample their table counts given the parent, the parent's counts are resampled by word range, and the
new totals are materialized for the shards. As usual in distributed samplers, each level sees the other's state as of
its last update. A token's probability is the mean of its predictive probabilities over the samples after burn-in.

Words are identified by 64-bit hashes. No vocabulary or count table is broadcast, collected or pruned.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelake.llm.arrays import lengths_to_offsets
from quotelake.llm.batches import sanitize_text
from quotelake.llm.bigram_shards import ShardBigrams, ShardTokens, partition_into_shards
from quotelake.llm.exchange import MESSAGE_SCHEMA, Inbox, build_messages, scatter
from quotelake.llm.packing import pack, unpack
from quotelake.llm.seating import PitmanYor
from quotelake.llm.storage import materialize
from quotelake.operators.frames import union_all

# Sentinel sender id for the message that carries a shard's own table counts into the next sweep.
_ITSELF = -1


@dataclass(frozen=True)
class Sampler:
    """Model hyperparameters and Markov chain length."""

    contexts: PitmanYor = PitmanYor(discount=0.8, strength=10.0)
    parent: PitmanYor = PitmanYor(discount=0.6, strength=10.0)
    burn_in: int = 2
    samples: int = 3
    seed: int = 0


class ParentCounts(NamedTuple):
    """Global counts for a sweep, the only sampler state collected to the driver."""

    vocabulary: int
    tokens: int
    customers: int
    tables: int


class ShardState:
    """A shard's state after a sweep: its local table counts and the global totals for its shared keys."""

    def __init__(
        self,
        restaurants: ShardBigrams,
        received: pa.Table,
        totals: ParentCounts,
        sampler: Sampler,
    ) -> None:
        is_local = pc.field("sender") == _ITSELF
        [tables] = unpack(Inbox(received.filter(is_local)).arrays[0].tobytes())
        key_customers, key_tables, parent_tables = Inbox(
            received.filter(~is_local)
        ).arrays
        statistics = (restaurants.customers, key_customers), (tables, key_tables)

        self._restaurants = restaurants
        self._level = sampler.contexts
        self._pairs = [restaurants.pair_totals(*counts) for counts in statistics]
        self._contexts = [restaurants.context_totals(*counts) for counts in statistics]
        self._parent = sampler.parent.predict(
            (key_tables, parent_tables),
            (totals.customers, totals.tables),
            1 / (totals.vocabulary + 1),
        )[restaurants.word_keys]
        self.word_counts = key_customers[restaurants.word_keys]

    def predict(self) -> np.ndarray:
        """Return P(word | context) for each bigram."""
        context_counts = [
            counts[self._restaurants.contexts] for counts in self._contexts
        ]
        return self._level.predict(self._pairs, context_counts, self._parent)

    def resample(self, rng: np.random.Generator) -> np.ndarray:
        """Sample new table counts for each bigram. A bigram split across shards gets a proportional rate in each."""
        customers = self._restaurants.customers
        rates = (
            self._level.draw_rates(self._contexts[1], rng)[self._restaurants.contexts]
            * self._parent
        )
        return self._level.draw_tables(
            customers, rates * customers / np.maximum(self._pairs[0], 1), rng
        )


class SweepState(NamedTuple):
    """The materialized state of the Markov chain after a sweep."""

    number: int
    received: DataFrame
    totals: ParentCounts


def score_language_model(
    docs: DataFrame,
    is_training: Column,
    sampler: Sampler = Sampler(),
    shard_bytes: int = 12 * 2**20,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, and score the full ``text`` of every row.

    Tokens are the words with A-Z lowercased, followed by one end token; a null or empty text has only the end token.
    The result has one row per input row, including null ids and duplicates (every copy counts in training):

    - ``doc_id``, ``training``, ``n_tokens``, and ``n_known``, the number of its tokens seen in training;
    - ``train_tokens``, the total number of training tokens;
    - ``unigram_score``, the text's log10 probability under an add-one smoothed unigram model, as a baseline;
    - ``score``, its log10 probability under the bigram model, and the corresponding ``perplexity``.

    Other columns are ignored, and an empty table gives no rows. Without training rows every token is the unknown
    word, and both scores are 0. A task holds the tokens of about ``shard_bytes`` of text at a time;
    increase it as executor memory allows, because fewer shards exchange fewer messages.
    """
    texts = docs.select(
        "doc_id",
        is_training.eqNullSafe(True).alias("training"),
        sanitize_text().alias("text"),
    )
    texts = texts.withColumn("key", F.xxhash64("doc_id", "training", "text"))
    rows = texts.groupBy("key", "doc_id", "training")
    rows = materialize(
        rows.agg(
            F.count("*").alias("copies"),
            F.sum(F.octet_length("text") + 8).alias("size"),
        ),
        "documents",
    )
    num_shards = math.ceil((rows.agg(F.sum("size")).first()[0] or 1) / shard_bytes)
    shards = partition_into_shards(texts.drop("doc_id"), num_shards, shard_bytes // 2)

    chain = [_run_sweep(shards, num_shards, None, sampler)]
    for _ in range(sampler.burn_in + sampler.samples):
        chain.append(_run_sweep(shards, num_shards, chain[-1], sampler))

    scores = _score_documents(shards, num_shards, chain[-sampler.samples :], sampler)
    return (
        rows.join(scores, "key")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select(
            "doc_id",
            "training",
            F.expr("n_tokens div copies").alias("n_tokens"),
            F.expr("n_known div copies").alias("n_known"),
            F.lit(chain[-1].totals.tokens).cast("long").alias("train_tokens"),
            (F.col("unigram_score") / F.col("copies")).alias("unigram_score"),
            (F.col("score") / F.col("copies")).alias("score"),
            F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
        )
    )


def _run_sweep(
    shards: DataFrame, num_buckets: int, previous: SweepState | None, sampler: Sampler
) -> SweepState:
    """Resample the table counts of all contexts, then the parent. The chain starts with one table per observed type."""
    iteration, totals = (
        (previous.number + 1, previous.totals) if previous else (0, None)
    )

    def resample_contexts(shard_data: pa.Table, received: pa.Table | None) -> pa.Table:
        shard = shard_data["shard"][0].as_py()
        restaurants = ShardBigrams(*unpack(shard_data["restaurants"][0].as_py()))
        if totals:
            rng = np.random.default_rng([sampler.seed, iteration, 1, shard])
            tables = ShardState(restaurants, received, totals, sampler).resample(rng)
        else:
            tables = np.minimum(restaurants.customers, 1)
        is_word = (
            np.bincount(restaurants.word_keys, minlength=len(restaurants.keys)) > 0
        )
        key_counts = restaurants.per_key(restaurants.customers), restaurants.per_key(
            tables
        )
        # Negative recipients are not buckets; they route the message back to the sending shard.
        loopback = build_messages(
            shard, -1 - shard, np.frombuffer(pack(tables), np.uint8)
        )
        return pa.concat_tables(
            [
                scatter(shard, num_buckets, restaurants.keys, is_word, *key_counts),
                loopback,
            ]
        )

    def resample_parent(received: pa.Table) -> pa.Table:
        inbox = Inbox(received)
        if inbox.recipient < 0:
            return _attach_parent_totals(
                build_messages(_ITSELF, -1 - inbox.recipient, *inbox.arrays),
                [0, 0, 0, 0],
            )
        is_word, counts, tables = inbox.combine(np.add).arrays
        customers = np.where(is_word, tables, 0)
        if totals:
            # Every bucket draws the same auxiliary variable, since all belong to the same parent restaurant.
            rate = sampler.parent.draw_rates(
                totals.tables, np.random.default_rng([sampler.seed, iteration])
            )
            rates = np.full(len(customers), rate / (totals.vocabulary + 1))
            rng = np.random.default_rng([sampler.seed, iteration, 2, inbox.recipient])
            parent_tables = sampler.parent.draw_tables(customers, rates, rng)
        else:
            parent_tables = np.minimum(customers, 1)
        partial_totals = [
            np.count_nonzero(customers),
            counts[is_word > 0].sum(),
            customers.sum(),
            parent_tables.sum(),
        ]
        return _attach_parent_totals(
            inbox.answer(counts, tables, parent_tables), partial_totals
        )

    by_shard = shards.select("shard", "restaurants").groupBy("shard")
    if previous:
        sent = by_shard.cogroup(previous.received.groupBy("recipient")).applyInArrow(
            resample_contexts, MESSAGE_SCHEMA
        )
    else:
        sent = by_shard.applyInArrow(
            lambda shard_data: resample_contexts(shard_data, None), MESSAGE_SCHEMA
        )
    schema = ", ".join(
        [MESSAGE_SCHEMA, *(f"{name} long" for name in ParentCounts._fields)]
    )
    received = materialize(
        sent.groupBy("recipient").applyInArrow(resample_parent, schema), "seating"
    )
    sums = received.agg(*map(F.sum, ParentCounts._fields)).first()
    return SweepState(
        iteration,
        received.drop(*ParentCounts._fields),
        ParentCounts(*(value or 0 for value in sums)),
    )


def _attach_parent_totals(responses: pa.Table, partial_totals: list[int]) -> pa.Table:
    """Attach a bucket's partial parent totals to its first response row, with zeros in the other rows."""
    for name, value in zip(ParentCounts._fields, partial_totals, strict=True):
        responses = responses.append_column(
            name,
            pa.array(np.where(np.arange(len(responses)) == 0, value, 0), pa.int64()),
        )
    return responses


def _score_documents(
    shards: DataFrame, num_buckets: int, sweeps: list[SweepState], sampler: Sampler
) -> DataFrame:
    """Compute per-document metrics. Documents span many shards, so partial sums are shuffled as arrays, not rows."""
    totals_by_sweep = {sweep.number: sweep.totals for sweep in sweeps}

    def score_shard(shard_data: pa.Table, received: pa.Table) -> pa.Table:
        restaurants = ShardBigrams(*unpack(shard_data["restaurants"][0].as_py()))
        probabilities = np.zeros(len(restaurants.customers))
        for iteration, totals in totals_by_sweep.items():
            state = ShardState(
                restaurants,
                received.filter(pc.field("sweep") == iteration),
                totals,
                sampler,
            )
            probabilities += state.predict() / len(totals_by_sweep)
        unigram = (state.word_counts + 1) / (totals.tokens + totals.vocabulary + 1)
        tokens = ShardTokens(*unpack(shard_data["uses"][0].as_py()))
        doc_keys, doc_indices = np.unique(tokens.documents, return_inverse=True)

        def sum_by_document(bigram_values: np.ndarray) -> np.ndarray:
            run_sums = np.add.reduceat(
                bigram_values[tokens.pairs], lengths_to_offsets(tokens.lengths)[:-1]
            )
            return np.bincount(doc_indices, run_sums).astype(bigram_values.dtype)

        is_known = np.minimum(state.word_counts, 1)
        metrics = (
            np.ones_like(is_known),
            is_known,
            np.log10(unigram),
            np.log10(probabilities),
        )
        return scatter(
            shard_data["shard"][0].as_py(),
            num_buckets,
            doc_keys,
            *map(sum_by_document, metrics),
        )

    schema = StructType.fromDDL(
        "key long, n_tokens long, n_known long, unigram_score double, score double"
    )

    def merge_partial_sums(partial_sums: pa.Table) -> pa.Table:
        inbox = Inbox(partial_sums).combine(np.add)
        return pa.table([inbox.keys.view(np.int64), *inbox.arrays], schema.names)

    received = union_all(
        sweep.received.withColumn("sweep", F.lit(sweep.number)) for sweep in sweeps
    )
    partial_sums = (
        shards.groupBy("shard")
        .cogroup(received.groupBy("recipient"))
        .applyInArrow(score_shard, MESSAGE_SCHEMA)
    )
    return partial_sums.groupBy("recipient").applyInArrow(merge_partial_sums, schema)
