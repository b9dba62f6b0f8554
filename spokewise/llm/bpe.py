"""Byte-level BPE encoding and decoding that matches the output of the tokenizers library.

A word's bytes form a doubly linked list, and a priority queue holds candidate merges by rank.
Entries invalidated by a merge stay in the queue and are skipped when popped (lazy deletion), so a
word of n bytes takes O(n log n) time. To keep the queue small, very long words are merged in chunks
and then re-encoded at the chunk boundaries. Decoding concatenates the vocabulary's byte strings.

Batches are dictionary-encoded: Python handles each distinct word once, and Arrow copies its ids to
every occurrence.
"""

import json
import re
import struct
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, count, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from spokewise.llm.texts import text_or_empty
from spokewise.llm.vocabularies import broadcast_tokenizer, cache_word
from spokewise.llm.word_splitting import split_at_word_boundaries, split_words
from spokewise.llm.workers import SLICE_BYTES, make_arrow_udf, iter_slices

# Maximum number of bytes merged at once. Each input byte uses about 200 bytes of memory.
CHUNK_BYTES = 2**12

# Bytes that map to themselves in the vocabulary. The rest map to code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE)), start=256))

# Model options that enable BPE variants this encoder does not implement.
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)

_NO_SYMBOL = -1


class MergeTable:
    """BPE merge rules, given in rank order as (left, right, merged) symbol ids."""

    def __init__(self, merges: list[tuple[int, int, int]], symbols: int):
        self._merged = [merged for _, _, merged in merges]
        # The extra, empty entry at the end is for the `_NO_SYMBOL` sentinel (index -1).
        self._ranks = [{} for _ in range(symbols + 1)]
        for rank, (left, right, _) in enumerate(merges):
            self._ranks[left][right] = rank

    def apply(self, word: Iterable[int]) -> list[int]:
        """Merge a word's symbols until no rule applies: lowest rank first, leftmost on ties."""
        ranks = self._ranks
        symbols = [_NO_SYMBOL, *word, _NO_SYMBOL]
        prev_links = list(range(-1, len(symbols)))
        next_links = list(range(1, len(symbols)))
        pair_ranks = [ranks[left].get(right) for left, right in pairwise(symbols)]
        queue = [(rank, pos) for pos, rank in enumerate(pair_ranks) if rank is not None]
        heapify(queue)
        while queue:
            rank, pos = heappop(queue)
            if pair_ranks[pos] != rank:
                continue
            prev_pos = prev_links[pos]
            removed_pos = next_links[pos]
            next_pos = next_links[removed_pos]
            next_links[pos], prev_links[next_pos] = next_pos, pos
            symbols[removed_pos], pair_ranks[removed_pos] = _NO_SYMBOL, None
            symbols[pos] = merged = self._merged[rank]

            pair_ranks[prev_pos] = rank = ranks[symbols[prev_pos]].get(merged)
            if rank is not None:
                heappush(queue, (rank, prev_pos))
            pair_ranks[pos] = rank = ranks[merged].get(symbols[next_pos])
            if rank is not None:
                heappush(queue, (rank, pos))
        return [symbol for symbol in symbols if symbol != _NO_SYMBOL]


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _concat_by_offsets(
    strings: pa.Array, indices: pa.Array, offsets: pa.Array
) -> pa.Array:
    """Take `strings` at `indices` and concatenate each group between consecutive `offsets`."""
    lists = pa.LargeListArray.from_arrays(offsets, strings.take(indices))
    return pc.binary_join(lists, pa.scalar(b"", strings.type))


class _WordIdCache(dict):
    """Cache of packed token ids by word that encodes the word on a miss."""

    def __init__(self, encode_word: Callable[[bytes], bytes]):
        self._encode_word = encode_word

    def __missing__(self, word: str) -> bytes:
        packed = self._encode_word(word.encode())
        cache_word(self, word, packed)
        return packed


class Codec:
    """Per-task encoder and decoder for a tokenizer file. `chunk_bytes` does not affect output."""

    def __init__(self, content: bytes, chunk_bytes: int = CHUNK_BYTES):
        spec = json.loads(content)
        vocab, pairs = spec["model"]["vocab"], spec["model"]["merges"]
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in pairs)
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._merges = MergeTable(merges, max(vocab.values()) + 1)
        self._stretch_bytes = chunk_bytes
        self._word_ids = _WordIdCache(self._encode_word)

        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        id_to_bytes = {
            token_id: token.translate(_UNPRINTABLE).encode("latin-1")
            for token, token_id in vocab.items()
            if token not in self._added
        }
        byte_to_id = {
            token_bytes: token_id
            for token_id, token_bytes in id_to_bytes.items()
            if len(token_bytes) == 1
        }
        self._byte_ids = [byte_to_id[bytes([byte])] for byte in range(256)]
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        # All out-of-range ids map to the trailing empty string.
        self._strings = np.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            object,
        )
        self._string_table = pa.array(self._strings, pa.binary())

    def _merged(self, data: bytes) -> list[int]:
        return self._merges.apply([self._byte_ids[byte] for byte in data])

    def _join(self, ids: array, chunk_ids: list[int]) -> None:
        """Append the next chunk's ids to `ids` in place, re-encoding the tokens at the boundary.

        A token sequence is a word's encoding if and only if every adjacent pair is the encoding of
        its own bytes. The boundary window is therefore wide enough once re-encoding leaves its
        first and last tokens unchanged.
        """
        for radius in (2**power for power in count(1)):
            boundary_ids = [*ids[-radius:], *chunk_ids[:radius]]
            reencoded_ids = self._merged(b"".join(self._strings[boundary_ids]))
            is_left_stable = radius >= len(ids) or reencoded_ids[0] == boundary_ids[0]
            is_right_stable = (
                radius >= len(chunk_ids) or reencoded_ids[-1] == boundary_ids[-1]
            )
            if is_left_stable and is_right_stable:
                ids[-radius:] = array("I", reencoded_ids + chunk_ids[radius:])
                return

    def _encode_word(self, word: bytes) -> bytes:
        if len(word) <= self._stretch_bytes:
            return _pack_ids(self._merged(word))
        ids = array("I")
        for start in range(0, len(word), self._stretch_bytes):
            self._join(ids, self._merged(word[start : start + self._stretch_bytes]))
        return np.asarray(ids, "<u4").tobytes()

    def _segments(self, text: str) -> list[str]:
        """Split a text into added tokens and bounded-length segments of the surrounding text."""
        parts = self._added_pattern.split(text)
        segments_per_part = (
            [part] if part in self._added else split_at_word_boundaries(part)
            for part in parts
        )
        return list(chain.from_iterable(segments_per_part))

    def _encode_segments(self, batch: pa.Array) -> list[bytes]:
        segments = batch.to_pylist()
        words = split_words(segments)
        dict_encoded = words.values.dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(
            list(map(self._word_ids.__getitem__, distinct_words)), pa.binary()
        )
        packed_segments = _concat_by_offsets(
            ids, dict_encoded.indices, words.offsets
        ).to_pylist()
        return [
            _pack_ids([self._added[segment]]) if segment in self._added else packed
            for segment, packed in zip(segments, packed_segments)
        ]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Encode each text to token ids, packed as little-endian unsigned 32-bit integers."""
        segments = pa.array(list(map(self._segments, texts)), pa.list_(pa.string()))
        packed = chain.from_iterable(
            map(self._encode_segments, iter_slices(segments.values, SLICE_BYTES))
        )
        return [
            b"".join(islice(packed, num_segments))
            for num_segments in segments.value_lengths().to_pylist()
        ]

    def decode(self, packed: list[bytes]) -> pa.Array:
        """Decode each sequence of packed token ids to text."""
        ids = np.minimum(np.frombuffer(b"".join(packed), "<u4"), len(self._strings) - 1)
        offsets = np.cumsum([0, *map(len, packed)]) // 4
        texts = _concat_by_offsets(self._string_table, pa.array(ids), pa.array(offsets))
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


@lru_cache(maxsize=1)
def _load_codec(content: bytes) -> Codec:
    return Codec(content)


def _broadcast_vocabulary(df: DataFrame, tokenizer_file: str) -> Broadcast:
    """Broadcast the tokenizer file, raising ValueError if it uses unsupported features."""
    content = broadcast_tokenizer(df.sparkSession, tokenizer_file)
    spec = json.loads(content.value)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    if (
        "merges" not in model
        or any(model.get(option) for option in _UNSUPPORTED_OPTIONS)
        or not model["vocab"].keys() >= set(ByteLevel.alphabet())
        or spec["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]
        )
    ):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    return content


def encode(
    documents: DataFrame, tokenizer_file: str, text_column: str = "text"
) -> DataFrame:
    """Add `token_ids`, the token ids of each text, without truncation.

    Null or empty text gives an empty array. Special tokens are not inserted, but any that appear in
    the text map to their ids. Rows are encoded independently, without a shuffle: duplicates are
    preserved and empty input gives empty output.
    """
    content = _broadcast_vocabulary(documents, tokenizer_file)

    def bpe_encode(texts: pa.Array) -> pa.Array:
        packed = _load_codec(content.value).encode(texts.to_pylist())
        return pa.array(
            [np.frombuffer(ids, "<i4") for ids in packed], pa.list_(pa.int32())
        )

    token_ids = make_arrow_udf(bpe_encode, "array<int>")(text_or_empty(text_column))
    return documents.withColumn("token_ids", token_ids)


def decode(
    df: DataFrame, tokenizer_file: str, ids_column: str = "token_ids"
) -> DataFrame:
    """Add `decoded`, the text decoded from each array of token ids.

    A null array gives an empty string, and null or unknown ids are skipped. Invalid UTF-8, such as
    a sequence that ends mid-character, is replaced with U+FFFD.
    """
    content = _broadcast_vocabulary(df, tokenizer_file)

    def bpe_decode(id_arrays: pa.Array) -> pa.Array:
        packed = [
            row.values.fill_null(-1).to_numpy().astype("<u4").tobytes()
            for row in id_arrays
        ]
        return _load_codec(content.value).decode(packed)

    ids = F.coalesce(F.col(ids_column).cast("array<int>"), F.array())
    return df.withColumn("decoded", make_arrow_udf(bpe_decode, "string")(ids))


def encode_and_decode(
    documents: DataFrame, tokenizer_file: str, text_column: str = "text"
) -> DataFrame:
    """Encode and decode in one pass, for round-trip validation while building training files.

    Adds `packed_ids`, the ids as little-endian unsigned 32-bit integers, and `decoded`.
    """
    content = _broadcast_vocabulary(documents, tokenizer_file)

    def bpe_round_trip(texts: pa.Array) -> pa.Array:
        codec = _load_codec(content.value)
        packed = codec.encode(texts.to_pylist())
        columns = [pa.array(packed, pa.binary()), codec.decode(packed)]
        return pa.StructArray.from_arrays(columns, ["packed_ids", "decoded"])

    round_trip_udf = make_arrow_udf(bpe_round_trip, "packed_ids binary, decoded string")
    result = round_trip_udf(text_or_empty(text_column))
    return documents.withColumns(
        {"packed_ids": result["packed_ids"], "decoded": result["decoded"]}
    )
