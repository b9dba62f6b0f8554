"""Token counting with batch encoding in an Arrow UDF that returns only the counts.

Long texts are split at the tokenizer's own boundaries, and the segments are encoded in batches of
roughly equal byte size. Memory per batch is therefore the same for short and long documents.
"""

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from spokewise.llm.texts import text_or_empty
from spokewise.llm.vocabularies import broadcast_tokenizer, cache_word
from spokewise.llm.workers import make_arrow_udf, iter_segments

SEGMENT_CHARS = 32_768
BATCH_BYTES = 4 * 2**20

# Split pattern used by vocabularies with end-of-word markers. Matches never contain whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Pre-tokenizers that split on whitespace and drop it.
_WORD_SPLITTERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
# Normalizers that process each word independently of its neighbours.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_BEFORE_SPACE = r"(?<=\S)(?=[ \t\r\n])"
# For texts without whitespace: between a Latin letter, digit, kana or ideograph and punctuation.
_BEFORE_PUNCTUATION = '(?<=[A-Za-z0-9ぁ-んァ-ン一-龥])(?=[,.;:/"，。、])'
_SINGLE_SPACE = re.compile(r"(?<=[A-Za-z0-9]) (?=[A-Za-z0-9])")


def _steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


class _HuggingFaceCounter:
    """Hugging Face token counter. `boundary` is None unless splitting is known to be safe."""

    def __init__(self, content: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known_words: dict[str, int] = {}

        spec = json.loads(content)
        normalizers = _steps(spec.get("normalizer"), "normalizers")
        first_step, *later_steps = _steps(
            spec.get("pre_tokenizer"), "pretokenizers"
        ) or [{}]
        added_tokens = spec.get("added_tokens", [])
        added_token_text = "".join(token["content"] for token in added_tokens)
        words_are_independent = (
            all(step in _WORDWISE_NORMALIZERS for step in normalizers)
            and all(step["type"] == "ByteLevel" for step in later_steps)
            and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
            and not re.search(r"\s", added_token_text)
        )
        self._drops_space = words_are_independent and first_step in _WORD_SPLITTERS
        keeps_space = (
            words_are_independent
            and first_step.get("use_regex")
            and not first_step["add_prefix_space"]
        )
        splits_at_punctuation = (
            first_step.get("type") != "WhitespaceSplit"
            and not any(token["single_word"] for token in added_tokens)
            and not re.search(_BEFORE_PUNCTUATION, added_token_text)
        )
        split_pattern = (
            f"{_BEFORE_SPACE}|{_BEFORE_PUNCTUATION}"
            if splits_at_punctuation
            else _BEFORE_SPACE
        )
        self.boundary = (
            re.compile(split_pattern) if self._drops_space or keeps_space else None
        )

    def _encoded_lengths(self, texts: list[str]) -> list[int]:
        return list(
            map(len, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )

    def _word_lengths(self, words: list[str]) -> np.ndarray:
        lengths = np.fromiter(map(self._known_words.get, words, repeat(-1)), np.int64)
        cache_misses = np.flatnonzero(lengths < 0)
        new_words = [words[i] for i in cache_misses.tolist()]
        lengths[cache_misses] = new_lengths = self._encoded_lengths(new_words)
        for word, length in zip(new_words, new_lengths):
            cache_word(self._known_words, word, length)
        return lengths

    def lengths(self, batch: pa.Array) -> np.ndarray:
        if not self._drops_space:
            return np.array(self._encoded_lengths(batch.to_pylist()))
        # Every space is a safe boundary here, so deduplicate the words and encode each only once.
        word_lists = pc.ascii_split_whitespace(batch)
        words = word_lists.flatten().dictionary_encode()
        lengths = self._word_lengths(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        cumulative_counts = np.concatenate(
            [[0], lengths[words.indices.to_numpy()].cumsum()]
        )
        return np.diff(cumulative_counts[word_lists.offsets.to_numpy()])


class _SentencePieceCounter:
    """SentencePiece token counter. The dummy prefix replaces the space dropped at each split."""

    def __init__(self, content: bytes):
        self._model = SentencePieceProcessor(model_proto=content)
        pieces = map(self._model.id_to_piece, range(len(self._model)))
        spans_words = any("▁" in piece.lstrip("▁") for piece in pieces)
        adds_prefix = self._model.encode("a", out_type=str)[0].startswith("▁")
        self.boundary = _SINGLE_SPACE if adds_prefix and not spans_words else None

    def lengths(self, batch: pa.Array) -> np.ndarray:
        return np.array(
            list(map(len, self._model.encode(batch.to_pylist(), num_threads=1)))
        )


_COUNTERS_BY_EXTENSION = {".json": _HuggingFaceCounter, ".model": _SentencePieceCounter}


@lru_cache(maxsize=1)
def counter_for(
    kind: str, content: bytes
) -> _HuggingFaceCounter | _SentencePieceCounter:
    return _COUNTERS_BY_EXTENSION[kind](content)


def iter_balanced_batches(texts: pa.Array, batch_bytes: int) -> Iterator[pa.Array]:
    """Yield batches of similar byte size, each exceeding `batch_bytes` by at most one text."""
    end_offsets = pc.binary_length(texts).to_numpy().cumsum()
    total_bytes = int(end_offsets.max(initial=0))
    split_offsets = np.linspace(0, total_bytes, total_bytes // batch_bytes + 2)[1:-1]
    for start, end in pairwise(
        sorted({0, *np.searchsorted(end_offsets, split_offsets, "right"), len(texts)})
    ):
        yield texts[start:end]


def with_token_counts(
    documents: DataFrame,
    tokenizer_file: str,
    text_column: str = "text",
    segment_chars: int = SEGMENT_CHARS,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add `n_tokens`, the token count of each full text as encoded by the tokenizer's library.

    `tokenizer_file` is a Hugging Face tokenizers `.json` or a SentencePiece `.model`. No special
    tokens, truncation or padding are applied. Null or empty text has 0 tokens. Rows are processed
    independently, without a shuffle, so duplicates are preserved and empty input gives empty
    output. `segment_chars` and `batch_bytes` never affect the counts: a long text without a safe
    boundary is encoded as a single segment.
    """
    extension = os.path.splitext(tokenizer_file)[1]
    if extension not in _COUNTERS_BY_EXTENSION:
        raise ValueError(f"{tokenizer_file} is neither a .json nor a .model tokenizer")
    if min(segment_chars, batch_bytes) < 1:
        raise ValueError("segment_chars and batch_bytes must be positive")
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer_file)

    def count_tokens(texts: pa.Array) -> pa.Array:
        counter = counter_for(extension, tokenizer_broadcast.value)
        segments = [
            list(iter_segments(text, counter.boundary, segment_chars))
            for text in texts.to_pylist()
        ]
        segments = pa.array(segments, pa.list_(pa.string()))
        lengths = map(
            counter.lengths, iter_balanced_batches(segments.flatten(), batch_bytes)
        )
        cumulative_counts = np.concatenate([[0], *lengths]).cumsum()
        return pa.array(
            np.diff(cumulative_counts[segments.offsets.to_numpy()]), pa.int64()
        )

    count_udf = make_arrow_udf(count_tokens, "long", slice_bytes=4 * batch_bytes)
    return documents.withColumn("n_tokens", count_udf(text_or_empty(text_column)))
