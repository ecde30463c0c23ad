"""Test BPE encoding and decoding for parity with the tokenizers library."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quotelake.errors import ConfigurationError
from quotelake.llm import bpe, dataset
from tests.builders import collect_sorted_tuples, values
from tests.llm.corpus import (
    sort_nulls_first,
    edge_case_documents,
    edge_case_rows,
    table,
)

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
REFERENCE_TOKENIZER = Tokenizer.from_file(str(TOKENIZER_DIR / dataset.VOCABULARY_FILE))
VOCABULARY = dataset.read_vocabulary()
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\xa0　\x1c\x85'aé1٣!.",
    "'s",
    "'ll",
    "'re",
    "'S",
    "l",
    "the",
    "<|endoftext|>",
    "<|end",
    "🚀",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS)
    | st.characters(exclude_categories=["Cn", "Cs"]),
    max_size=30,
).map("".join)


def library_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=8))
def test_encode_matches_reference_and_round_trips(texts):
    encoded = VOCABULARY.encode(pa.array(["skipped", *texts])[1:])
    assert encoded.to_pylist() == list(map(library_ids, texts))
    assert VOCABULARY.decode(encoded) == texts


@pytest.mark.parametrize("plane", range(17))
def test_encode_matches_reference_in_every_unicode_plane(plane):
    """The "'s" suffix exposes the character class: it is a contraction after a letter, but "'" joins a symbol."""
    code_points = range(plane << 16, (plane + 1) << 16, 1 if plane < 4 else 61)
    texts = [
        f"{chr(code_point)}'s"
        for code_point in code_points
        if not 0xD800 <= code_point < 0xE000
    ]
    expected = [
        encoding.ids
        for encoding in REFERENCE_TOKENIZER.encode_batch(
            texts, add_special_tokens=False
        )
    ]
    encoded = VOCABULARY.encode(pa.array(texts)).to_pylist()
    assert [
        text
        for text, ids, expected_ids in zip(texts, encoded, expected, strict=True)
        if ids != expected_ids
    ] == []


@pytest.mark.parametrize("length", [255, 256, 257, 5000])
@pytest.mark.parametrize("letters", ["a", "ab", "etaoinshr", "=-", "0123456789"])
def test_encodes_words_below_and_above_length_limit(length, letters):
    word = "".join(random.Random(length).choices(letters, k=length))
    assert VOCABULARY.encode(pa.array([word])).to_pylist() == [library_ids(word)]


def test_special_token_does_not_span_texts():
    texts = ["<|endof", "text|>"]
    assert VOCABULARY.encode(pa.array(texts)).to_pylist() == list(
        map(library_ids, texts)
    )


def test_decode_matches_reference_for_random_ids():
    rng = random.Random(1)
    id_lists = [rng.choices([*range(300), 50_256, 60_000], k=12) for _ in range(300)]
    expected = [
        REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False) for ids in id_lists
    ]
    assert VOCABULARY.decode(pa.array(id_lists, pa.list_(pa.int32()))) == expected


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ConfigurationError, match="end_of_word_suffix"):
        bpe.Vocabulary.load(str(TOKENIZER_DIR / "word_bpe_49k.json"))


def test_handles_edge_case_rows(spark):
    docs = edge_case_documents(spark)
    expected = sort_nulls_first(
        (doc_id, library_ids(text), text or "") for doc_id, text, *_ in edge_case_rows()
    )
    for round_trip_df in (
        bpe.decode(bpe.encode(docs, VOCABULARY), VOCABULARY),
        bpe.round_trip(docs, VOCABULARY),
    ):
        assert (
            collect_sorted_tuples(round_trip_df, "doc_id", "token_ids", "decoded")
            == expected
        )
    assert bpe.encode(docs.limit(0), VOCABULARY).isEmpty()

    token_ids_df = table(
        spark, "token_ids array<int>", [(None,), ([],), ([None, -1, 64],)]
    )
    assert values(bpe.decode(token_ids_df, VOCABULARY), "decoded") == ["", "", "a"]
