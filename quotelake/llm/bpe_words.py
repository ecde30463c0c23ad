r"""Pre-tokenization for byte-level BPE: split text into the words within which merges are applied.

The splits match the standard GPT-2 pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

but are computed from the classes of adjacent characters, vectorized over a batch of texts.
"""

import sys

import numpy as np
import tokenizers

OTHER, LETTER, NUMBER, SPACE = range(4)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# All letters, numbers and whitespace are in the first four Unicode planes. Surrogates cannot occur in valid text.
SURROGATES_START = 0xD800
SURROGATES_END = 0xE000
WRITING_END = 0x40000


def character_classes() -> np.ndarray:
    """Classify every code point using the Unicode tables of the ``tokenizers`` library.

    Other Unicode versions differ on thousands of recent characters and would produce different word boundaries.
    """
    code_points = np.r_[:SURROGATES_START, SURROGATES_END:WRITING_END].astype("<u4")
    characters = code_points.tobytes().decode("utf-32-le")
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for char_class, pattern in (
        (LETTER, r"\p{L}+"),
        (NUMBER, r"\p{N}+"),
        (SPACE, r"\s+"),
    ):
        splitter = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(pattern), "removed", invert=True
        )
        for _, (start, end) in splitter.pre_tokenize_str(characters):
            classes[code_points[start:end]] = char_class
    return classes


def word_offsets(
    data: np.ndarray, hard_boundaries: np.ndarray, class_lookup: np.ndarray
) -> np.ndarray:
    """Return the starting byte offset of each word in UTF-8 ``data``, followed by the total length.

    Neither words nor lookaheads cross the byte offsets in ``hard_boundaries``, which must include both ends of the data.
    """
    characters = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    byte_offsets = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    is_hard_boundary = np.zeros(len(byte_offsets), bool)
    is_hard_boundary[np.searchsorted(byte_offsets, hard_boundaries)] = True

    char_classes = class_lookup[characters]
    split_mask = is_hard_boundary.copy()
    split_mask[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a word, and attach it to the word if it is an ASCII space.
    last_spaces = np.flatnonzero(
        (char_classes[:-1] == SPACE)
        & (char_classes[1:] != SPACE)
        & ~is_hard_boundary[1:-1]
    )
    split_mask[last_spaces] = True
    split_mask[last_spaces[characters[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((characters == ord("'")) & split_mask[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[characters[matches + offset] == ord(letter)]
        split_mask[matches + 1] = False
        split_mask[matches + 1 + len(suffix)] = True
    return byte_offsets[split_mask]
