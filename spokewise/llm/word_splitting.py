"""Pre-tokenization: split texts into the words within which byte-level BPE applies merges.

A word is a contraction, a run of whitespace, or a run of letters, numbers or other characters
with an optional leading space.
"""

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from spokewise.llm.workers import iter_segments

SEGMENT_CHARS = 2**18

# Suffixes that form a separate word together with a leading apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_LETTER, _NUMBER, _OTHER, _SPACE, _TEXT_END = range(5)
_EXAMPLES = {_LETTER: "a", _NUMBER: "0", _SPACE: "\t"}

_PAGE_SIZE = 0x800
_SURROGATE_PAGE = 0xD800
# All letters, numbers and whitespace are below this code point.
_LETTER_PLANES = 0x40000


@cache
def _get_char_class_ranges() -> dict[int, list[tuple[str, str]]]:
    """Return the inclusive character ranges for letters, numbers and whitespace.

    Ranges are derived from the tokenizers library, whose Unicode version may differ from Python's.
    """
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    ranges = {_LETTER: [], _NUMBER: [], _SPACE: [(" ", " ")]}
    for page_start in set(range(0, _LETTER_PLANES, _PAGE_SIZE)) - {_SURROGATE_PAGE}:
        # Drop the space, which would be grouped with the characters that follow it.
        page = "".join(map(chr, range(page_start, page_start + _PAGE_SIZE))).replace(
            " ", ""
        )
        for _, (start, end) in pre_tokenize(page):
            for char_class, example in _EXAMPLES.items():
                if len(pre_tokenize(example + page[start])) == 1:
                    ranges[char_class].append((page[start], page[end - 1]))
    return ranges


@cache
def _build_char_class_table() -> np.ndarray:
    """Build the character class lookup table. The last entry covers all higher code points."""
    char_classes = np.full(_LETTER_PLANES + 1, _OTHER, np.uint8)
    for char_class, ranges in _get_char_class_ranges().items():
        for first, last in ranges:
            char_classes[ord(first) : ord(last) + 1] = char_class
    return char_classes


@cache
def _safe_boundary_pattern() -> re.Pattern:
    """Return a regex matching positions that are word boundaries in any context."""
    letters, numbers, spaces = (
        "".join(map("-".join, _get_char_class_ranges()[char_class]))
        for char_class in _EXAMPLES
    )
    return re.compile(
        f"(?<=[{letters}])(?=[^{letters}])|(?<=[{numbers}])(?=[^{numbers}])"
        f"|(?<=[^{spaces}])(?=[{spaces}])"
    )


def split_at_word_boundaries(
    text: str, segment_chars: int = SEGMENT_CHARS
) -> Iterator[str]:
    """Split a text into segments that preserve its words, even if it has no whitespace."""
    return iter_segments(text, _safe_boundary_pattern(), segment_chars)


def _find_word_starts(texts: list[str]) -> np.ndarray:
    """Return the character offset of each word in the concatenated texts."""
    code_points = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le"), "<u4")
    text_ends = np.cumsum([len(text) + 1 for text in texts], dtype=np.intp) - 1
    char_classes = _build_char_class_table().take(code_points, mode="clip")
    char_classes[text_ends] = _TEXT_END

    is_start = np.ones(len(code_points), bool)
    is_start[1:] = (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    # The last character of a whitespace run starts a new word, unless the text ends there.
    is_start[:-1] |= (char_classes[:-1] == _SPACE) & (char_classes[1:] < _SPACE)

    apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return np.flatnonzero(is_start[char_classes != _TEXT_END])


def split_words(texts: list[str]) -> pa.LargeListArray:
    """Split each text into a list of words without creating a Python object per word."""
    word_starts = _find_word_starts(texts)
    data = "".join(texts).encode()
    char_byte_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 != 0b10)
    offsets = np.append(char_byte_offsets[word_starts], len(data)).astype(
        np.int64, copy=False
    )
    words = pa.LargeStringArray.from_buffers(
        len(word_starts), pa.py_buffer(offsets), pa.py_buffer(data)
    )
    list_offsets = np.searchsorted(word_starts, np.cumsum([0, *map(len, texts)]))
    return pa.LargeListArray.from_arrays(list_offsets, words)
