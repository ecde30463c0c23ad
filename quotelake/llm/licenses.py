"""Rule-based license detection for documents.

Text is normalized to lowercase words separated by single spaces. A single Aho-Corasick pass selects the rules whose
keywords occur, and only those rules' regexes are evaluated. Overlapping matches are then resolved by priority and
containment. No shuffle is required.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotelake.llm.batches import add_columns, sanitize_text
from quotelake.llm.license_rules import DENIAL, PHRASE, RULES, LicenseRule

# Words consist of ASCII letters, ASCII digits and any non-ASCII characters.
_WORD = re.compile(r"([^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+)")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()

DETECTIONS_SCHEMA = "array<struct<label: string, evidence: string, confidence: double, first_word: long, start: long, end: long>>"


class RuleMatch(NamedTuple):
    """A match of the rule at index ``rule`` over the word range ``[first, stop)``."""

    first: int
    stop: int
    rule: int


class LicenseScanner:
    """Matches text against an ordered list of rules, using a keyword prefilter."""

    def __init__(self, rules: Sequence[LicenseRule]) -> None:
        self._rules = list(rules)
        indices_by_keyword = defaultdict(list)
        for rule_index, rule in enumerate(rules):
            indices_by_keyword[rule.keyword].append(rule_index)
        self._keywords = ahocorasick.Automaton()
        for keyword, rule_indices in indices_by_keyword.items():
            self._keywords.add_word(keyword, tuple(rule_indices))
        self._keywords.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count of a UTF-8 text and its detections, sorted by position."""
        words = text.translate(_NORMALIZATION_TABLE).split()
        matches = self._resolve(
            self._matches(b" ".join([b"", *words, b""]).decode()), len(words)
        )
        if not matches:
            return len(words), []
        offsets = np.cumsum(
            np.fromiter(map(len, _WORD.split(text.decode())), np.int64)
        ).tolist()

        def build_detection(first: int, stop: int, rule_index: int) -> tuple:
            evidence, label, _ = self._rules[rule_index]
            return (
                label,
                evidence.name,
                evidence.confidence,
                first,
                offsets[2 * first],
                offsets[2 * stop - 1],
            )

        return len(words), [build_detection(*match) for match in sorted(matches)]

    def _matches(self, normalized: str) -> list[RuleMatch]:
        candidates = (
            {i for _, indices in self._keywords.iter(normalized) for i in indices}
            if self._rules
            else ()
        )
        matches = [
            (*match.span(), i)
            for i in candidates
            for match in re.finditer(self._rules[i].regex, normalized)
        ]
        if not matches:
            return []
        space_offsets = np.flatnonzero(
            np.frombuffer(normalized.encode("utf-32-le"), "<u4") == ord(" ")
        )
        starts, ends, rule_indices = np.array(matches).T
        columns = (
            np.searchsorted(space_offsets, starts - 1),
            np.searchsorted(space_offsets, ends),
            rule_indices,
        )
        return list(map(RuleMatch, *(column.tolist() for column in columns)))

    def _resolve(self, matches: list[RuleMatch], word_count: int) -> list[RuleMatch]:
        """Resolve overlapping matches by priority, then length, then rule order.

        A match is suppressed if accepted matches already cover at least half of its words. ``DENIAL`` matches can
        suppress others but are not reported. ``PHRASE`` matches bypass overlap resolution and are always reported.
        """

        def precedence_key(match: RuleMatch) -> tuple[int, ...]:
            return (
                -self._rules[match.rule].evidence.priority,
                match.first - match.stop,
                match.rule,
                match.first,
            )

        covered, resolved = bytearray(word_count), []
        for match in sorted(matches, key=precedence_key):
            evidence = self._rules[match.rule].evidence
            length = match.stop - match.first
            if evidence == PHRASE:
                resolved.append(match)
            elif 2 * covered.count(1, match.first, match.stop) < length:
                covered[match.first : match.stop] = b"\x01" * length
                if evidence != DENIAL:
                    resolved.append(match)
        return resolved


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Scan the full ``text`` and add ``n_words`` and ``detections``, replacing columns with the same names.

    Each detection has the license ``label``, the ``evidence`` type and its ``confidence``, a zero-based ``first_word``
    index, and ``start`` and exclusive ``end`` offsets in code points. Ties go to the earlier rule. Null or empty text
    has no words and no detections. Duplicate rows are preserved, and empty input produces empty output.
    """
    scanner = LicenseScanner(rules)

    def scan_batch(texts: pa.Array) -> list[tuple]:
        return list(
            zip(
                *map(scanner.scan, texts.cast(pa.large_binary()).to_pylist()),
                strict=True,
            )
        )

    return add_columns(
        docs,
        sanitize_text(),
        f"n_words long, detections {DETECTIONS_SCHEMA}",
        scan_batch,
    )
