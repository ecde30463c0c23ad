"""Byte-level BPE encoding and decoding with a given vocabulary.

Neither operation requires a shuffle. Each batch of texts is split into words, merges are applied once per distinct
word, and the resulting token lists are reassembled in text order.
"""

import json
import re
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.errors import ConfigurationError
from quotelake.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    flatten_bytes,
)
from quotelake.llm.batches import add_columns, sanitize_text
from quotelake.llm.bpe_merges import NO_TOKEN, MergeTable
from quotelake.llm.bpe_words import character_classes, word_offsets


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 maps to itself; other bytes use U+0100 onwards."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(0x100 + index): byte for index, byte in enumerate(remapped)
    }


def _unsupported_options(config: dict) -> list[str]:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    options = {
        "model": model.get("type") != "BPE",
        "normalizer": config.get("normalizer"),
        "pre_tokenizer": pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        "add_prefix_space": pre_tokenizer.get("add_prefix_space"),
        **{name: model.get(name) for name in model_options},
        **{
            name: any(token.get(name) for token in config["added_tokens"])
            for name in ("single_word", "lstrip", "rstrip")
        },
    }
    return [name for name, used in options.items() if used]


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer lookup tables. They are shipped to every task, and their size depends only on the vocabulary file."""

    tokens: pa.Array
    """The bytes of each token id, followed by an empty entry for unknown ids."""
    byte_ids: np.ndarray
    merges: MergeTable
    special_ids: dict[bytes, int]
    classes: np.ndarray

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a byte-level BPE from a ``tokenizers`` JSON file, rejecting any other tokenizer type."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if unsupported := _unsupported_options(config):
            raise ConfigurationError(
                f"{path} is not a plain byte-level BPE; see its {', '.join(unsupported)}"
            )

        alphabet = _byte_alphabet()
        vocab = config["model"]["vocab"]
        special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            token_id: bytes(alphabet.get(char, 0) for char in token)
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {token_id: content for content, token_id in special_ids.items()}
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        return cls(
            tokens=pa.array(
                [
                    id_to_bytes.get(token_id, b"")
                    for token_id in range(max(id_to_bytes) + 2)
                ]
            ),
            byte_ids=np.array(
                [vocab[char] for char in sorted(alphabet, key=alphabet.get)], np.int32
            ),
            merges=MergeTable(
                pd.Index(
                    [vocab[left] << 32 | vocab[right] for left, right in pairs],
                    dtype=np.int64,
                ),
                np.array([vocab[left + right] for left, right in pairs], np.int32),
            ),
            special_ids=special_ids,
            classes=character_classes(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as lists of token ids."""
        data, text_offsets = flatten_bytes(texts)
        special_offsets = self._special_spans(data.tobytes(), text_offsets)
        splits = word_offsets(
            data, np.concatenate([text_offsets, special_offsets]), self.classes
        )
        inside_special = (np.searchsorted(special_offsets, splits) % 2 == 1) & ~np.isin(
            splits, special_offsets
        )
        splits = splits[~inside_special]

        words = to_binary_array(data, splits).dictionary_encode()
        tokens = self._encode_words(words.dictionary).take(words.indices)
        return to_list_array(
            tokens.values,
            np.diff(tokens.offsets.to_numpy()[np.searchsorted(splits, text_offsets)]),
        )

    def decode(self, token_lists: pa.ListArray) -> list[str]:
        """Decode non-null lists of token ids to text."""
        unk_id = len(self.tokens) - 1
        ids = token_lists.flatten().fill_null(unk_id).to_numpy()
        data, offsets = flatten_bytes(
            self.tokens.take(np.where((ids >= 0) & (ids < unk_id), ids, unk_id))
        )
        texts = to_binary_array(
            data,
            offsets[lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())],
        )
        return [text.decode(errors="replace") for text in texts.to_pylist()]

    def _special_spans(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Return interleaved start and end offsets of special tokens, taking the longest match at each position."""
        present = sorted(
            (content for content in self.special_ids if content in data),
            key=len,
            reverse=True,
        )
        if not present:
            return np.empty(0, np.int64)
        pattern = re.compile(b"|".join(map(re.escape, present)))
        spans = zip(text_offsets[:-1], text_offsets[1:], strict=True)
        return np.array(
            [match.span() for span in spans for match in pattern.finditer(data, *span)],
            np.int64,
        ).ravel()

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(words)
        merged = self.merges.apply(self.byte_ids[data], offsets)
        for content, token_id in self.special_ids.items():
            if (word_idx := words.index(content).as_py()) >= 0:
                merged[offsets[word_idx] : offsets[word_idx + 1]] = NO_TOKEN
                merged[offsets[word_idx]] = token_id
        has_token = merged != NO_TOKEN
        return to_list_array(
            merged[has_token], np.diff(lengths_to_offsets(has_token)[offsets])
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the full ``text`` column and add or replace ``token_ids`` and ``n_tokens``.

    Null or empty text produces no tokens. Special tokens that appear literally in the text map to their ids, but none
    are inserted. Rows are encoded independently, so duplicates are preserved and empty input gives empty output.
    """

    def encode_batch(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        token_lists = vocabulary.encode(texts)
        return token_lists, pc.list_value_length(token_lists).to_numpy()

    return add_columns(
        docs, sanitize_text(), "token_ids array<int>, n_tokens long", encode_batch
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids``, including special tokens, and add or replace the ``decoded`` column.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    ids = F.coalesce("token_ids", F.array().cast("array<int>"))
    return add_columns(
        df, ids, "decoded string", lambda token_lists: [vocabulary.decode(token_lists)]
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one Python worker to avoid sending the ids back from the JVM."""

    def round_trip_batch(texts: pa.Array) -> tuple[pa.Array, np.ndarray, list[str]]:
        token_lists = vocabulary.encode(texts)
        return (
            token_lists,
            pc.list_value_length(token_lists).to_numpy(),
            vocabulary.decode(token_lists),
        )

    return add_columns(
        docs,
        sanitize_text(),
        "token_ids array<int>, n_tokens long, decoded string",
        round_trip_batch,
    )
