"""Derive word tags from document labels. A *cue* is a word or stem that distinguishes a sample's toxic documents."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from quotelake.llm.arrays import factorize, mix, lengths_to_offsets
from quotelake.llm.batches import slices
from quotelake.llm.crf import word_forms
from quotelake.llm.words import TokenizedTexts, hash_strings

# Indices into word_forms of the candidate cue forms: the word and its two prefix stems.
CUE_FORMS = (0, 1, 2)
# Minimum odds ratio for a toxic label, and minimum document frequency, required of a cue.
ODDS_RATIO = 10
MIN_DOCUMENTS = 3
# MinHash signature length. A text that shares any MinHash value with an earlier text is a near-duplicate.
NUM_MINHASHES = 3


def near_dedup_mask(texts: pa.Array) -> pa.Array:
    """Return False for near-duplicates of earlier texts, whose rare words would otherwise be mistaken for cues."""
    seen, keep_mask = set(), []
    for batch_slice in slices(texts):
        shingles, doc_indices = TokenizedTexts.of(texts[batch_slice]).shingles(5)
        minhashes = np.full(
            (NUM_MINHASHES, batch_slice.stop - batch_slice.start),
            np.iinfo(np.uint64).max,
        )
        for row in minhashes:
            shingles = mix(shingles)
            np.minimum.at(row, doc_indices, shingles)
        for signature in minhashes.T.tolist():
            keep_mask.append(seen.isdisjoint(signature))
            seen.update(signature)
    return pa.array(keep_mask, pa.bool_())


def tag_cues(batches: Sequence[tuple[TokenizedTexts, pa.Table]]) -> list[np.ndarray]:
    """Return a mask per batch marking the cue words in documents whose ``label`` is toxic."""
    if not batches:
        return []
    is_toxic = np.concatenate([table["label"].to_numpy() == 1 for _, table in batches])
    batch_offsets = lengths_to_offsets([len(table) for _, table in batches])
    indexed = [
        (words, offset)
        for (words, _), offset in zip(batches, batch_offsets[:-1], strict=True)
    ]
    tags = [np.zeros(len(words.ids), bool) for words, _ in indexed]
    for form_idx in CUE_FORMS:
        hashed = [
            (hash_strings(word_forms(words.vocabulary)[form_idx]), words, offset)
            for words, offset in indexed
        ]
        pairs = [
            _distinct_form_document_pairs(hashes[words.ids], words.owners + offset)
            for hashes, words, offset in hashed
        ]
        cues = _select_cues(*map(np.concatenate, zip(*pairs, strict=True)), is_toxic)
        for (hashes, words, offset), batch_tags in zip(hashed, tags, strict=True):
            batch_tags |= (
                np.isin(hashes, cues)[words.ids] & is_toxic[words.owners + offset]
            )
    return tags


def _distinct_form_document_pairs(
    forms: np.ndarray, doc_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    _, first_indices = np.unique(
        forms + mix(doc_indices.astype(np.uint64)), return_index=True
    )
    return forms[first_indices], doc_indices[first_indices].astype(np.int32)


def _select_cues(
    forms: np.ndarray, doc_indices: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Select forms that meet the cue thresholds and pass a likelihood-ratio test, given distinct form-document pairs.

    The test is repeated on toxic documents not yet covered by a cue. This finds cues in low-resource languages, which
    are too rare to be significant across all toxic documents.
    """
    unique_forms, form_ids = factorize(forms)

    def count_docs_per_form(doc_mask: np.ndarray) -> np.ndarray:
        return np.bincount(form_ids[doc_mask[doc_indices]], minlength=len(unique_forms))

    toxic_freq = count_docs_per_form(is_toxic)
    clean_freq = count_docs_per_form(~is_toxic)
    eligible = (toxic_freq >= MIN_DOCUMENTS) & (
        toxic_freq * clean_freq.sum() >= ODDS_RATIO * clean_freq * toxic_freq.sum()
    )
    llr_threshold = np.log(
        np.count_nonzero(toxic_freq + clean_freq >= MIN_DOCUMENTS) + 1
    )
    is_cue = np.zeros(len(unique_forms), bool)
    uncovered = is_toxic.copy()
    while True:
        base_rate = (toxic_freq.sum() + 1) / (toxic_freq.sum() + clean_freq.sum() + 2)
        toxic_rate = np.clip(
            toxic_freq / np.maximum(toxic_freq + clean_freq, 1), base_rate, 1 - 1e-9
        )
        llr = toxic_freq * np.log(toxic_rate / base_rate) + clean_freq * np.log(
            (1 - toxic_rate) / (1 - base_rate)
        )
        is_new_cue = eligible & (llr > llr_threshold) & ~is_cue
        if not is_new_cue.any():
            return unique_forms[is_cue]
        is_cue |= is_new_cue
        uncovered[doc_indices[is_new_cue[form_ids]]] = False
        toxic_freq = count_docs_per_form(uncovered)
