"""Partition all bigrams of a corpus once into materialised shards of bounded size.

Bigrams are partitioned by context, so most contexts (restaurants, in Chinese restaurant process terms) are in a single
shard. To limit skew, hot contexts are salted by word and hot bigrams by document. A sample identifies these hot keys
and the common words to dictionary-encode. It only affects routing and encoding: every token is kept and counted.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.arrays import (
    factorize,
    mix,
    lengths_to_offsets,
    parent_indices,
    run_start_mask,
    runs,
    sum_by_group,
)
from quotelake.llm.batches import slices
from quotelake.llm.packing import pack, unpack
from quotelake.llm.storage import partition_by_shard, materialize_shards
from quotelake.llm.words import TokenizedTexts

# End-of-text token, also used as the context of a text's first word.
END = np.uint64(0)
SAMPLE_ONE_IN = 100
COMMON_WORDS = 2**17
# A context or bigram is salted once it would take up more than 1 / PIECES_PER_SHARD of a shard.
PIECES_PER_SHARD = 8
NOT_SHARED = -1


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary hashes, and each token's vocabulary index and text index."""
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    hashes = np.append(words.vocabulary_hashes(), END)
    return (
        hashes,
        np.insert(words.ids, lengths_to_offsets(words.counts)[1:], len(hashes) - 1),
        parent_indices(words.counts + 1),
    )


def _hash_bigrams(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(mix(contexts) + words)


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


class ShardBigrams(NamedTuple):
    """The distinct bigrams of one shard, including those that occur only outside the training set."""

    keys: np.ndarray
    """Sorted hashes of the keys aggregated across shards: all words, plus the hot contexts and bigrams."""
    customers: np.ndarray
    """Count of each bigram in the training set."""
    contexts: np.ndarray
    """Context index of each bigram."""
    word_keys: np.ndarray
    """Index into ``keys`` of each bigram's word."""
    pair_keys: np.ndarray
    """Index into ``keys`` of each bigram, or ``NOT_SHARED``."""
    context_keys: np.ndarray
    """Index into ``keys`` of each context, or ``NOT_SHARED``."""

    def per_key(self, counts: np.ndarray) -> np.ndarray:
        """Aggregate per-bigram ``counts`` into this shard's partial sum for each key."""
        totals = sum_by_group(self.word_keys, counts, len(self.keys))
        for key_indices, local_counts in (
            (self.pair_keys, counts),
            (self.context_keys, self._per_context(counts)),
        ):
            totals[key_indices[key_indices != NOT_SHARED]] = local_counts[
                key_indices != NOT_SHARED
            ]
        return totals

    def pair_totals(self, counts: np.ndarray, key_totals: np.ndarray) -> np.ndarray:
        """Return each bigram's total across all shards."""
        return np.where(
            self.pair_keys == NOT_SHARED, counts, key_totals[self.pair_keys]
        )

    def context_totals(self, counts: np.ndarray, key_totals: np.ndarray) -> np.ndarray:
        """Return each context's total across all shards."""
        return np.where(
            self.context_keys == NOT_SHARED,
            self._per_context(counts),
            key_totals[self.context_keys],
        )

    def _per_context(self, counts: np.ndarray) -> np.ndarray:
        return sum_by_group(self.contexts, counts, len(self.context_keys))


class ShardTokens(NamedTuple):
    """The tokens of one shard, grouped into contiguous runs by document."""

    documents: np.ndarray
    lengths: np.ndarray
    pairs: np.ndarray


@dataclass(frozen=True)
class TokenRouting:
    """Skew-aware token partitioner. Array sizes are bounded by ``COMMON_WORDS`` and ``PIECES_PER_SHARD * shards``."""

    shards: int
    common_words: np.ndarray
    hot_keys: np.ndarray

    @classmethod
    def sample(cls, texts: DataFrame, num_shards: int) -> Self:
        """Estimate the frequent words and bigrams from documents whose ``key`` is a multiple of ``SAMPLE_ONE_IN``."""

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in slices(batch["text"]):
                    hashes, word_ids, _ = _tokenize(batch["text"][row_slice])
                    words = hashes[word_ids]
                    for is_bigram, keys in (
                        (False, words),
                        (True, _hash_bigrams(np.roll(words, 1), words)),
                    ):
                        uniques, counts = pc.value_counts(keys.view(np.int64)).flatten()
                        yield pa.record_batch(
                            {
                                "is_pair": pa.repeat(is_bigram, len(uniques)),
                                "key": uniques,
                                "n": counts,
                            }
                        )

        max_hot_keys = PIECES_PER_SHARD * num_shards
        sampled = texts.where(F.col("key") % SAMPLE_ONE_IN == 0).mapInArrow(
            count_ngrams, "is_pair boolean, key long, n long"
        )
        counts = sampled.groupBy("is_pair", "key").agg(F.sum("n").alias("n"))
        words, bigrams = (
            counts.where(F.col("is_pair") == is_bigram)
            .orderBy(F.desc("n"), "key")
            .limit(top_k)
            .toArrow()
            for is_bigram, top_k in (
                (False, max(COMMON_WORDS, max_hot_keys)),
                (True, max_hot_keys),
            )
        )
        hot_keys = pa.concat_tables([words, bigrams]).filter(
            pc.field("n") > int(words["n"].to_numpy().sum()) // max_hot_keys
        )
        return cls(
            num_shards,
            *(
                table["key"].to_numpy().view(np.uint64)
                for table in (words[:COMMON_WORDS], hot_keys)
            )
        )

    def parcels(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Tokenise a batch of documents and return one serialised payload (``parcel``) per target ``shard``."""
        hashes, word_ids, doc_indices = _tokenize(batch["text"])
        context_ids = np.roll(word_ids, 1)
        doc_keys = batch["key"].to_numpy().view(np.uint64)
        is_training = batch["training"].to_numpy(zero_copy_only=False)
        codes = (
            pc.index_in(pa.array(hashes), pa.array(self.common_words))
            .fill_null(-1)
            .to_numpy()
            + 1
        )

        partition_keys = hashes[context_ids]
        hot_context_indices = np.flatnonzero(_is_in(hashes, self.hot_keys)[context_ids])
        partition_keys[hot_context_indices] = _hash_bigrams(
            partition_keys[hot_context_indices], hashes[word_ids[hot_context_indices]]
        )
        hot_bigram_indices = hot_context_indices[
            _is_in(partition_keys[hot_context_indices], self.hot_keys)
        ]
        partition_keys[hot_bigram_indices] = mix(
            partition_keys[hot_bigram_indices]
            + doc_keys[doc_indices[hot_bigram_indices]]
        )
        shard_ids = (partition_keys % np.uint64(self.shards)).astype(
            np.min_scalar_type(self.shards)
        )

        def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            token_codes = codes[ids]
            return token_codes, hashes[ids[token_codes == 0]]

        def pack_tokens(indices: np.ndarray) -> bytes:
            starts = np.flatnonzero(run_start_mask(doc_indices[indices]))
            docs = doc_indices[indices[starts]]
            lengths = np.diff(starts, append=len(indices))
            return pack(
                doc_keys[docs],
                is_training[docs],
                lengths,
                *encode(context_ids[indices]),
                *encode(word_ids[indices])
            )

        order = np.argsort(shard_ids, kind="stable")
        payloads = {
            shard_id: pack_tokens(order[token_slice])
            for shard_id, token_slice in runs(shard_ids[order])
        }
        return pa.record_batch(
            {
                "shard": pa.array(payloads.keys(), pa.int32()),
                "parcel": pa.array(payloads.values()),
            }
        )

    def assemble(self, payloads: pa.Table) -> pa.Table:
        """Merge one shard's payloads into its serialised bigrams (``restaurants``) and tokens (``uses``)."""
        columns = zip(
            *(unpack(payload.as_py()) for payload in payloads["parcel"]), strict=True
        )
        doc_keys, is_training, lengths, *encoded = map(np.concatenate, columns)
        del columns
        contexts, context_ids = factorize(self._decode(encoded.pop(0), encoded.pop(0)))
        words, word_ids = factorize(self._decode(encoded.pop(0), encoded.pop(0)))
        bigrams, bigram_ids = np.unique(
            context_ids.astype(np.int64) << 32 | word_ids, return_inverse=True
        )
        training_counts = np.bincount(
            bigram_ids[np.repeat(is_training, lengths)], minlength=len(bigrams)
        )
        packed_tokens = pack(
            *ShardTokens(doc_keys, lengths, bigram_ids.astype(np.int32))
        )

        context_ids = (bigrams >> 32).astype(np.int32)
        word_ids = bigrams.astype(np.int32)
        bigram_hashes = _hash_bigrams(contexts[context_ids], words[word_ids])
        is_hot_bigram = _is_in(bigram_hashes, self.hot_keys)
        is_hot_context = _is_in(contexts, self.hot_keys)
        keys = np.sort(
            np.concatenate(
                [words, bigram_hashes[is_hot_bigram], mix(contexts[is_hot_context])]
            )
        )

        def find_key_indices(hashes: np.ndarray, is_shared: np.ndarray) -> np.ndarray:
            indices = np.full(len(hashes), NOT_SHARED, np.int32)
            indices[is_shared] = np.searchsorted(keys, hashes[is_shared])
            return indices

        word_keys = np.searchsorted(keys, words).astype(np.int32)[word_ids]
        shared_indices = find_key_indices(
            bigram_hashes, is_hot_bigram
        ), find_key_indices(mix(contexts), is_hot_context)
        packed_bigrams = pack(
            *ShardBigrams(
                keys, training_counts, context_ids, word_keys, *shared_indices
            )
        )
        return pa.table(
            {
                "shard": payloads["shard"][:1],
                "restaurants": [packed_bigrams],
                "uses": [packed_tokens],
            }
        )

    def _decode(self, codes: np.ndarray, rare_hashes: np.ndarray) -> np.ndarray:
        hashes = np.append(END, self.common_words)[codes]
        hashes[codes == 0] = rare_hashes
        return hashes


def partition_into_shards(
    texts: DataFrame, num_shards: int, slice_bytes: int
) -> DataFrame:
    """Shard the bigrams of documents (``key``, ``training``, ``text``) into ``shard``, ``restaurants`` and ``uses``.

    Every ``slice_bytes`` of text produces one payload per shard, so larger slices mean fewer shuffle records.
    """
    routing = TokenRouting.sample(texts, num_shards)

    def route_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices(batch["text"], slice_bytes, len(batch)):
                yield routing.parcels(batch[row_slice])

    def assemble_shard(payloads: pa.Table) -> pa.Table:
        return routing.assemble(payloads)

    payloads = partition_by_shard(
        texts.mapInArrow(route_tokens, "shard int, parcel binary"), num_shards
    )
    assembled = payloads.groupBy("shard").applyInArrow(
        assemble_shard, "shard int, restaurants binary, uses binary"
    )
    return materialize_shards(assembled, "bigrams", num_shards)
