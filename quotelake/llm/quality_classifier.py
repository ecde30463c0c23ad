"""k-nearest-neighbour (k-NN) quality classifier over latent semantic analysis (LSA) embeddings.

Each text is a weighted bag of terms: words, word shapes, word lengths, and features for repetition and text length.
The latent space is a truncated SVD of a size-limited labelled sample. The sample's vectors are broadcast, and every
document is compared with all of them, one block at a time and without a shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quotelake.llm.arrays import (
    to_binary_array,
    mix,
    lengths_to_offsets,
    flatten_bytes,
    run_start_mask,
)
from quotelake.llm.batches import add_columns, slices, sanitize_text
from quotelake.llm.training import SampleLimits, collect_labelled_sample
from quotelake.llm.words import TokenizedTexts, hash_strings

# Documents per block, which bounds the size of the cosine similarity matrix held in memory.
BLOCK_ROWS = 256
# Weight of the prior (the sample's mean label) in each vote. It only dominates when no neighbour is similar.
PRIOR_WEIGHT = 0.01
# Vector components are rounded to multiples of this, so dot products are exact regardless of summation order.
QUANTIZATION_STEP = 2.0**-20

_WORD_LENGTH, _TEXT_LENGTH, _REPETITION = (np.uint64(kind << 32) for kind in (1, 2, 3))


def _word_shapes(vocabulary: pa.Array) -> pa.DictionaryArray:
    """Collapse each run of capitals, other letters or digits to one symbol: ``Catch-22,`` becomes ``Aa-0,``."""
    char_classes = np.arange(256, dtype=np.uint8)
    for first, last, symbol in (b"AZA", b"aza", b"090", b"\x80\xffa"):
        char_classes[first : last + 1] = symbol
    data, offsets = flatten_bytes(vocabulary)
    data = char_classes[data]
    keep_mask = np.append(run_start_mask(data), True)
    keep_mask[offsets] = True
    return to_binary_array(
        data[keep_mask[:-1]], lengths_to_offsets(keep_mask)[offsets]
    ).dictionary_encode()


def _extract_terms(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield, per term type, the term hashes and each occurrence's term index and text index."""
    words = TokenizedTexts.of(texts)
    word_hashes = hash_strings(pc.ascii_lower(words.vocabulary))
    yield word_hashes, words.ids, words.owners

    shapes = _word_shapes(words.vocabulary)
    yield mix(hash_strings(shapes.dictionary)), shapes.indices.to_numpy()[
        words.ids
    ], words.owners

    buckets = np.arange(64, dtype=np.uint64)
    yield _WORD_LENGTH + buckets, np.minimum(
        pc.utf8_length(words.vocabulary).to_numpy(), 20
    )[words.ids], words.owners
    yield _TEXT_LENGTH + buckets, np.log2(words.counts + 1).astype(int), np.arange(
        len(texts)
    )

    # Detect trigrams that repeat within a text. The low bits of each key hold the text index.
    hashes = word_hashes[words.ids]
    low_bits = np.uint64(2 ** len(texts).bit_length() - 1)
    trigrams = mix(
        mix(mix(hashes[:-2]) + hashes[1:-1]) + hashes[2:]
    ) & ~low_bits | words.owners[2:].astype(np.uint64)
    trigrams = np.sort(trigrams[words.owners[:-2] == words.owners[2:]])
    yield _REPETITION + buckets, run_start_mask(trigrams).astype(int), (
        trigrams & low_bits
    ).astype(int)


def _term_counts(texts: pa.Array, terms: np.ndarray) -> np.ndarray:
    """Return the document-term count matrix for ``terms``."""
    index, width = pd.Index(terms), len(terms) + 1
    cells = [
        rows * width + (index.get_indexer(hashes) + 1)[ids]
        for hashes, ids, rows in _extract_terms(texts)
    ]
    return np.bincount(np.concatenate(cells), minlength=len(texts) * width).reshape(
        -1, width
    )[:, 1:]


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


def _most_frequent_terms(
    texts: pa.Array, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``max_terms`` terms by document frequency, along with those frequencies."""
    partial_counts = [pd.Series([], np.empty(0, np.uint64), dtype=np.int64)]
    for batch in slices(texts):
        for hashes, ids, text_ids in _extract_terms(texts[batch]):
            unique_hashes, inverse = np.unique(hashes, return_inverse=True)
            pair_keys = np.sort(inverse[ids] * len(texts) + text_ids)
            doc_counts = np.bincount(
                pair_keys[run_start_mask(pair_keys)] // len(texts),
                minlength=len(unique_hashes),
            )
            partial_counts.append(pd.Series(doc_counts, unique_hashes))
    doc_freqs = pd.concat(partial_counts).groupby(level=0).sum()
    top_terms = doc_freqs[doc_freqs > 0].nlargest(max_terms)
    return top_terms.index.to_numpy(), top_terms.to_numpy()


class NeighbourModel(NamedTuple):
    """An LSA projection and labelled embeddings: at most ``(max_terms + limits.documents) * dimensions`` values."""

    terms: np.ndarray
    projection: np.ndarray
    """Maps the square roots of term counts to latent coordinates. Includes the IDF weights."""
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        limits: SampleLimits = SampleLimits(),
        max_terms: int = 1024,
        dimensions: int = 32,
    ) -> Self:
        """Fit the model to ``labels`` (``doc_id``, and ``label`` 1 for good), using a sample capped by ``limits``."""
        sample = collect_labelled_sample(docs, labels, limits)
        texts = sample["text"].combine_chunks()
        terms, doc_freqs = _most_frequent_terms(texts, max_terms)
        idf = 1 + np.log((1 + len(texts)) / (1 + doc_freqs))
        sqrt_counts = np.zeros((len(texts), len(terms)))
        for batch in slices(texts):
            sqrt_counts[batch] = np.sqrt(_term_counts(texts[batch], terms))

        # The leading eigenvectors of the Gram matrix are the leading right singular vectors of the TF-IDF matrix.
        tfidf = _normalize_rows(sqrt_counts * idf)
        eigenvalues, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
        projection = idf[:, None] * eigenvectors[:, eigenvalues > 1e-9][:, -dimensions:]
        return cls(
            terms,
            projection,
            _quantize_vectors(sqrt_counts @ projection),
            sample["label"].to_numpy(),
        )

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return a unit-length embedding for each text, or a zero vector if it has no known terms."""
        return _quantize_vectors(
            np.sqrt(_term_counts(texts, self.terms)) @ self.projection
        )

    def vote(self, vectors: np.ndarray, neighbours: int) -> np.ndarray:
        """Return the cosine-weighted mean label of each vector's nearest neighbours with positive similarity."""
        prior = (self.labels.sum() + 1) / (len(self.labels) + 2)
        scores = np.full(len(vectors), prior)
        kth = -min(neighbours, len(self.labels))
        for start in range(0, len(vectors) if len(self.labels) else 0, BLOCK_ROWS):
            cosines = vectors[start : start + BLOCK_ROWS] @ self.vectors.T
            thresholds = np.maximum(
                np.partition(cosines, kth, axis=1)[:, [kth]], QUANTIZATION_STEP
            )
            rows, neighbour_ids = np.nonzero(cosines >= thresholds)
            weights = cosines[rows, neighbour_ids]
            label_sums = (
                np.bincount(rows, weights * self.labels[neighbour_ids], len(cosines))
                + PRIOR_WEIGHT * prior
            )
            scores[start : start + BLOCK_ROWS] = label_sums / (
                np.bincount(rows, weights, len(cosines)) + PRIOR_WEIGHT
            )
        return scores


def _quantize_vectors(vectors: np.ndarray) -> np.ndarray:
    return np.round(_normalize_rows(vectors) / QUANTIZATION_STEP) * QUANTIZATION_STEP


def score_quality(
    docs: DataFrame, model: NeighbourModel, neighbours: int = 9
) -> DataFrame:
    """Add or replace ``score``, the quality of ``text`` from 0 to 1 (higher is better).

    Neighbours tied with the k-th nearest also vote. Null text is treated as empty. A text with no similar labelled
    example gets the sample's mean label, and a model without labels returns 0.5. Each text is scored in full and
    independently, so duplicate rows are preserved and empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        local_model = NeighbourModel(*broadcast_model.value)
        return [local_model.vote(local_model.embed(texts), neighbours)]

    return add_columns(docs, sanitize_text(), "score double", score_batch)
