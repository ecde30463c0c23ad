"""Toxic span detection and document scoring with a conditional random field (CRF).

The CRF is trained on word-level tags from a bounded sample. Tags come from annotated spans or, when only document
labels are available, from cue words that distinguish toxic documents. Scoring runs forward-backward over every word
of every document, without a shuffle.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.arrays import lengths_to_offsets
from quotelake.llm.batches import add_columns, slices, sanitize_text
from quotelake.llm.crf import PUNCTUATION, CrfTagger
from quotelake.llm.cues import near_dedup_mask, tag_cues
from quotelake.llm.logistic import fit_logistic, sigmoid
from quotelake.llm.training import SampleLimits, collect_labelled_sample
from quotelake.llm.words import WORD, TokenizedTexts

# Bytes of text per training batch.
BATCH_BYTES = 2**17
# With these prior weights, a document's score exceeds 0.5 when its maximum marginal does.
PRIOR_CALIBRATION = (-4.0, 8.0, 0.0)

SPANS_SCHEMA = "array<struct<start: long, end: long, probability: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the logistic calibration weights that map its marginals to a document score."""

    tagger: CrfTagger
    calibration: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
    ) -> Self:
        """Train on document ``labels`` (``doc_id`` and ``label``, 1 for toxic), using a sample within ``limits``.

        A model trained without toxic examples detects no spans.
        """
        sample = collect_labelled_sample(docs, labels, limits, balanced=True)
        batches = _split_into_batches(
            sample.filter(near_dedup_mask(sample["text"].combine_chunks()))
        )
        return cls._fit_tags(batches, tag_cues(batches))

    @classmethod
    def fit_spans(
        cls,
        docs: DataFrame,
        annotations: DataFrame,
        limits: SampleLimits = SampleLimits(),
    ) -> Self:
        """Train on ``annotations``: ``doc_id`` and its toxic ``spans``, each with a ``start`` and an ``end``."""
        labels = annotations.select(
            "doc_id", (F.size("spans") > 0).cast("int").alias("label")
        )
        sample = collect_labelled_sample(docs, labels, limits, balanced=True)
        sampled_annotations = annotations.where(
            F.col("doc_id").isin(sample["doc_id"].to_pylist())
        )
        exploded_spans = sampled_annotations.select("doc_id", F.inline("spans"))
        spans = (
            exploded_spans.select("doc_id", "start", "end")
            .dropna()
            .distinct()
            .toArrow()
        )

        def tag_words(doc_id: int, text: str) -> np.ndarray:
            doc_spans = spans.filter(pc.field("doc_id") == doc_id)
            offsets = _word_offsets(text)
            return (
                (offsets[:, :1] < doc_spans["end"].to_numpy())
                & (offsets[:, 1:] > doc_spans["start"].to_numpy())
            ).any(axis=1)

        batches = _split_into_batches(sample)
        tags = [
            np.concatenate(
                [tag_words(row["doc_id"], row["text"]) for row in rows.to_pylist()]
            )
            for _, rows in batches
        ]
        return cls._fit_tags(batches, tags)

    @classmethod
    def _fit_tags(
        cls,
        batches: Sequence[tuple[TokenizedTexts, pa.Table]],
        tags: Sequence[np.ndarray],
    ) -> Self:
        tagger = CrfTagger.fit(
            [
                (words, batch_tags)
                for (words, _), batch_tags in zip(batches, tags, strict=True)
            ]
        )
        features = [
            row
            for words, _ in batches
            for row in _calibration_features(words, tagger.marginals(words))
        ]
        labels = [label for _, rows in batches for label in rows["label"].to_pylist()]
        prior = np.array(PRIOR_CALIBRATION)
        return cls(
            tagger,
            fit_logistic(
                np.reshape(features, (-1, len(prior))), np.array(labels), prior
            ),
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 and the toxic ``spans`` of the full ``text``, overwriting columns of those names.

    A span is a run of words with marginals of at least 0.5, stripped of surrounding punctuation. It has a ``start``
    and an exclusive ``end`` as zero-based code point offsets, and its maximum marginal as ``probability``. A null or
    empty text gets no spans and the intercept-only score. Identical texts get identical scores, duplicate rows are
    preserved, and an empty input gives an empty result.
    """

    def score_batch(texts: pa.Array) -> tuple[np.ndarray, list[list[tuple]]]:
        words = TokenizedTexts.of(texts)
        marginals = model.tagger.marginals(words)
        offsets = lengths_to_offsets(words.counts)
        spans: list[list[tuple]] = [[]] * len(texts)
        for index in np.unique(words.owners[marginals >= 0.5]):
            spans[index] = _find_toxic_spans(
                texts[index].as_py(), marginals[offsets[index] : offsets[index + 1]]
            )
        return (
            sigmoid(
                (_calibration_features(words, marginals) * model.calibration).sum(
                    axis=1
                )
            ),
            spans,
        )

    return add_columns(
        docs, sanitize_text(), f"score double, spans {SPANS_SCHEMA}", score_batch
    )


def _calibration_features(words: TokenizedTexts, marginals: np.ndarray) -> np.ndarray:
    """Return each text's intercept term, maximum marginal and log soft count of toxic words (robust to text length)."""
    max_marginals = np.zeros(len(words.counts))
    np.maximum.at(max_marginals, words.owners, marginals)
    log_toxic_counts = np.log1p(
        np.bincount(words.owners, marginals**2, len(max_marginals))
    )
    return np.column_stack(
        [np.ones(len(max_marginals)), max_marginals, log_toxic_counts]
    )


def _word_offsets(text: str) -> np.ndarray:
    """Return the start and end offsets of each word."""
    parts = re.split(f"({WORD})", text)
    return np.cumsum(np.fromiter(map(len, parts), np.int64))[:-1].reshape(-1, 2)


def _find_toxic_spans(text: str, marginals: np.ndarray) -> list[tuple[int, int, float]]:
    offsets, spans = _word_offsets(text), []
    for start_word, end_word in np.flatnonzero(
        np.diff(marginals >= 0.5, prepend=False, append=False)
    ).reshape(-1, 2):
        start = int(offsets[start_word, 0])
        span_text = text[start : offsets[end_word - 1, 1]]
        stripped = span_text.strip(PUNCTUATION) or span_text
        start += span_text.index(stripped)
        spans.append(
            (start, start + len(stripped), float(marginals[start_word:end_word].max()))
        )
    return spans


def _split_into_batches(sample: pa.Table) -> list[tuple[TokenizedTexts, pa.Table]]:
    texts = sample["text"].combine_chunks()
    return [
        (TokenizedTexts.of(texts[batch_slice]), sample[batch_slice])
        for batch_slice in slices(texts, BATCH_BYTES)
    ]
