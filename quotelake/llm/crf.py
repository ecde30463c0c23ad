"""A linear-chain conditional random field (CRF) that tags each word as clean (0) or toxic (1).

Each text is one chain that starts and ends in the clean state. All weights are relative to that state, so each
forward-backward message is a scalar: the odds of the toxic state.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, islice
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotelake.llm.arrays import run_start_mask
from quotelake.llm.words import TokenizedTexts

PUNCTUATION = string.punctuation + "«»‘’“”¡¿…"
# Each feature template is (index into word_forms, word offset from the position being tagged).
FEATURE_TEMPLATES = ((0, 0), (1, 0), (2, 0), (3, 0), (0, -1), (0, 1))

TRAINING_STEPS = 200
LEARNING_RATE = 1.0
WEIGHT_DECAY = 0.002
TOLERANCE = 1e-12


def word_forms(vocabulary: pa.Array) -> list[pa.Array]:
    """Return each lowercased, punctuation-trimmed word, its 4- and 5-character prefixes and its 4-character suffix."""
    normalized = pc.utf8_lower(pc.utf8_trim(vocabulary, PUNCTUATION))
    return [
        normalized,
        *(
            pc.utf8_slice_codeunits(normalized, *bounds)
            for bounds in ((0, 4), (0, 5), (-4,))
        ),
    ]


def _forward_messages(
    odds: np.ndarray, start_mask: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute the forward message that each word receives from the preceding words.

    The recursion is vectorized over all positions. Each iteration propagates only the messages that changed, one word
    further, so it converges to the same values as a sequential left-to-right pass.
    """
    (clean_to_clean, clean_to_toxic), (toxic_to_clean, toxic_to_toxic) = transitions
    messages = np.full(len(odds), clean_to_toxic / clean_to_clean)
    has_next = np.append(~start_mask[1:], False)
    senders = np.flatnonzero(has_next)
    while len(senders):
        belief = odds[senders] * messages[senders]
        receivers = senders + 1
        updated = (clean_to_toxic + toxic_to_toxic * belief) / (
            clean_to_clean + toxic_to_clean * belief
        )
        changed = np.abs(updated - messages[receivers]) > TOLERANCE * updated
        messages[receivers] = updated
        senders = receivers[changed & has_next[receivers]]
    return messages


def forward_backward(
    scores: np.ndarray, start_mask: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's probability of being toxic, and the joint probability that it and the previous word are.

    ``scores`` holds the per-word log weights of the toxic state, ``start_mask`` marks the first word of each chain,
    and ``transitions[a, b]`` is the log weight of the transition from state a to state b.
    """
    odds = np.exp(np.clip(scores, -100, 100))
    factors = np.exp(transitions)
    forward = odds * _forward_messages(odds, start_mask, factors)
    end_mask = np.roll(start_mask, -1)
    belief = forward * _forward_messages(odds[::-1], end_mask[::-1], factors.T)[::-1]
    marginals = belief / (1 + belief)
    from_toxic = np.where(start_mask, 0, np.roll(forward, 1)) * factors[1, 1]
    return marginals, marginals * from_toxic / (from_toxic + factors[0, 1])


@dataclass(frozen=True)
class CrfTagger:
    """A trained CRF. Only forms observed at toxic positions become features, so the training sample bounds its size."""

    known_forms: list[pa.Array]
    """The word forms that have a weight, per feature template."""
    weights: np.ndarray
    """Known-form weights, followed by the out-of-vocabulary, span-boundary and within-span weights."""

    def marginals(self, words: TokenizedTexts) -> np.ndarray:
        """Return the probability that each word is toxic, given its full text."""
        return self._infer(self._features(words), run_start_mask(words.owners))[0]

    @classmethod
    def fit(cls, batches: Sequence[tuple[TokenizedTexts, np.ndarray]]) -> Self:
        """Maximize the L2-regularized log-likelihood with Adagrad, using one batch of words and tags per step."""
        known_forms = _collect_tagged_forms(batches)
        tagger = cls(known_forms, np.zeros(sum(map(len, known_forms)) + 3))
        num_toxic = sum(tags.sum() for _, tags in batches)
        num_words = sum(len(tags) for _, tags in batches)
        tagger.weights[-2:] = np.log((num_toxic + 1) / (num_words + 1000)) * np.array(
            [0.5, 1]
        )

        def featurize(
            words: TokenizedTexts, tags: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            return tagger._features(words), run_start_mask(words.owners), tags

        squared_grad_sum = np.ones(len(tagger.weights))
        for features, start_mask, tags in islice(
            cycle(featurize(*batch) for batch in batches), TRAINING_STEPS
        ):
            gradient = (
                tagger._gradient(features, start_mask, tags)
                - WEIGHT_DECAY * tagger.weights
            )
            squared_grad_sum += gradient**2
            tagger.weights[:] += LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
        return tagger

    def _features(self, words: TokenizedTexts) -> np.ndarray:
        """Return the index into ``weights`` for each feature template and word."""
        forms = word_forms(words.vocabulary)
        oov_idx = len(self.weights) - 3
        features, base_idx = [], 0
        for (form_idx, offset), known in zip(
            FEATURE_TEMPLATES, self.known_forms, strict=True
        ):
            indices = (
                pc.index_in(forms[form_idx], known)
                .fill_null(oov_idx - base_idx)
                .to_numpy()
                + base_idx
            )
            features.append(
                np.append(indices, oov_idx).astype(np.min_scalar_type(oov_idx))[
                    _word_ids_at_offset(words, offset)
                ]
            )
            base_idx += len(known)
        return np.array(features)

    def _infer(
        self, features: np.ndarray, start_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        boundary_weight, inside_weight = self.weights[-2:]
        scores = sum(self.weights[row] for row in features)
        return forward_backward(
            scores,
            start_mask,
            np.array([[0, boundary_weight], [boundary_weight, inside_weight]]),
        )

    def _gradient(
        self, features: np.ndarray, start_mask: np.ndarray, tags: np.ndarray
    ) -> np.ndarray:
        """Compute the log-likelihood gradient: observed minus expected feature counts."""
        unary_probs, pairwise_probs = self._infer(features, start_mask)
        gradient = np.zeros(len(self.weights))
        for row in features:
            gradient += np.bincount(row, tags - unary_probs, len(gradient))
        inside_grad = (
            tags & np.roll(tags, 1) & ~start_mask
        ).sum() - pairwise_probs.sum()
        gradient[-2:] = 2 * (tags.sum() - unary_probs.sum() - inside_grad), inside_grad
        return gradient


def _word_ids_at_offset(words: TokenizedTexts, offset: int) -> np.ndarray:
    """Return the vocabulary id of the word at ``offset`` from each position, or -1 if it is outside the text."""
    if not offset:
        return words.ids
    out_of_bounds = np.roll(run_start_mask(words.owners), min(0, -offset))
    return np.where(out_of_bounds, -1, np.roll(words.ids, -offset))


def _collect_tagged_forms(
    batches: Sequence[tuple[TokenizedTexts, np.ndarray]],
) -> list[pa.Array]:
    forms_by_template: list[set[str]] = [set() for _ in FEATURE_TEMPLATES]
    for words, tags in batches:
        for (form_idx, offset), forms in zip(
            FEATURE_TEMPLATES, forms_by_template, strict=True
        ):
            ids = _word_ids_at_offset(words, offset)[tags]
            forms.update(
                word_forms(words.vocabulary.take(ids[ids >= 0]))[form_idx].to_pylist()
            )
    return [pa.array(sorted(forms), pa.string()) for forms in forms_by_template]
