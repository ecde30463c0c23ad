"""Word tokenization on ASCII whitespace, for both Spark columns and Arrow arrays."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.llm.arrays import mix, parent_indices, local_indices

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def split_words(text: Column) -> Column:
    """Split text into an array of words. Null text gives an empty array."""
    normalized = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D]", " ")
    return F.array_remove(F.split(normalized, " "), "")


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


@dataclass(frozen=True)
class TokenizedTexts:
    """The flattened, dictionary-encoded words of a batch. String operations run once per ``vocabulary`` entry."""

    vocabulary: pa.Array
    ids: np.ndarray
    """The vocabulary index of each word."""
    owners: np.ndarray
    """The index of the text that each word belongs to."""
    counts: np.ndarray
    """The number of words in each text."""

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize an array of non-null texts."""
        token_lists = pc.ascii_split_whitespace(texts)
        encoded = token_lists.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[ids]
        text_indices = parent_indices(pc.list_value_length(token_lists).to_numpy())[
            is_word
        ]
        return cls(
            encoded.dictionary,
            ids[is_word],
            text_indices,
            np.bincount(text_indices, minlength=len(texts)),
        )

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry."""
        return hash_strings(self.vocabulary)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and text index of every ``width``-word shingle. A shorter text forms a single shingle."""
        hashes = self.vocabulary_hashes()[self.ids]
        positions = local_indices(self.counts)
        remaining = self.counts[self.owners] - positions
        shingles = hashes.copy()
        for offset in range(1, width):
            np.copyto(
                shingles[:-offset],
                mix(shingles[:-offset]) + hashes[offset:],
                where=remaining[:-offset] > offset,
            )
        is_complete = (remaining >= width) | (positions == 0)
        return mix(shingles[is_complete]), self.owners[is_complete]
