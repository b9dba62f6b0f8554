"""Tests for BPE: round trips and parity with the tokenizers library and a naive merge."""

import random
import struct
import sys
import tracemalloc
from hashlib import sha256
from itertools import chain, pairwise, product
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from spokewise.llm.bpe import Codec, MergeTable, decode, encode
from spokewise.llm.queries import COUNTING_TOKENIZER, TRAINING_TOKENIZER, bpe_round_trip
from spokewise.llm.vocabularies import tokenizer_path
from spokewise.llm.word_splitting import split_at_word_boundaries, split_words
from tests.compare import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus_df,
    garbled,
    make_documents,
    read_stored_rows,
    write_corpus,
)


@pytest.fixture(scope="module")
def path() -> str:
    return tokenizer_path(TRAINING_TOKENIZER)


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(path)


def naive_bpe_merge(symbols: list[int], merges: dict) -> list[int]:
    while candidates := [
        (merges[p], pos) for pos, p in enumerate(pairwise(symbols)) if p in merges
    ]:
        (_, symbol), pos = min(candidates)
        symbols = [*symbols[:pos], symbol, *symbols[pos + 2 :]]
    return symbols


def test_priority_queue_merge_matches_naive_merge():
    rng = random.Random(1)
    for _ in range(500):
        pairs = [tuple(rng.choices(range(2 + rank), k=2)) for rank in range(12)]
        merges = {pair: (rank, 2 + rank) for rank, pair in enumerate(pairs)}
        symbols = rng.choices([0, 1], k=rng.randrange(40))
        merge_table = MergeTable(
            [(*pair, 2 + rank) for rank, pair in enumerate(pairs)], symbols=14
        )
        assert merge_table.apply(symbols) == naive_bpe_merge(symbols, merges)


def test_edge_case_texts_match_reference_encoding_and_round_trip(spark, path, library):
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    encoded_df = encode(make_corpus_df(spark, make_documents(EDGE_CASE_TEXTS)), path)
    assert collect_by_doc_id(encoded_df, "token_ids") == [
        library.encode(text).ids for text in texts
    ]
    assert collect_by_doc_id(decode(encoded_df, path), "decoded") == texts


def test_word_boundaries_match_reference_around_unicode_characters(
    spark, path, library
):
    characters = [chr(code) for code in range(0x3100)]
    texts = [
        "".join(f"a{c}  {c}{c}\n {c}" for c in characters[offset::8])
        for offset in range(8)
    ]
    encoded_df = encode(make_corpus_df(spark, make_documents(texts)), path)
    assert collect_by_doc_id(encoded_df, "token_ids") == [
        library.encode(text).ids for text in texts
    ]


def test_pre_tokenization_matches_reference_for_all_code_points_and_segment_boundaries(
    library,
):
    pre_tokenize = library.pre_tokenizer.pre_tokenize_str
    all_chars = "".join(
        map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1)))
    )
    for text in (all_chars, "", "a", "1", *map(garbled, range(200))):
        words = [text[start:end] for _, (start, end) in pre_tokenize(text)]
        assert split_words([text]).to_pylist() == [words]
        assert (
            split_words(
                list(split_at_word_boundaries(text, segment_chars=1))
            ).values.to_pylist()
            == words
        )


def test_batched_texts_are_pre_tokenized_independently(library):
    pre_tokenize = library.pre_tokenizer.pre_tokenize_str
    texts = [
        "".join(text)
        for length in range(6)
        for text in product("' \nslr1é!", repeat=length)
    ]
    random.Random(5).shuffle(texts)
    words = [
        [text[start:end] for _, (start, end) in pre_tokenize(text)] for text in texts
    ]
    assert split_words(texts).to_pylist() == words


def test_batch_with_added_tokens_and_multi_segment_text_round_trips(path, library):
    codec = Codec(Path(path).read_bytes())
    eos_token = "<|endoftext|>"
    texts = [
        "",
        f"a  {eos_token}'s{eos_token}{eos_token} ",
        "we're I've I'm it'd don't 中文 " * 80_000,
        eos_token[:-1],
        ">",
    ]
    packed = codec.encode(texts)
    assert packed == [
        struct.pack(f"<{len(encoding)}I", *encoding.ids)
        for encoding in library.encode_batch(texts)
    ]
    assert codec.decode(packed).to_pylist() == texts
    assert codec.encode([]) == codec.decode([]).to_pylist() == []


def test_text_without_whitespace_is_split_into_bounded_segments():
    segments = list(split_at_word_boundaries("中文，12;" * 1_000, segment_chars=60))
    assert max(map(len, split_words(segments))) < 50


@pytest.mark.parametrize("stretch_bytes", [1, 7, 64])
def test_chunked_merge_preserves_token_ids(path, library, stretch_bytes):
    codec = Codec(Path(path).read_bytes(), stretch_bytes)
    rng = random.Random(3)
    alphabets = [
        "a",
        "-",
        "=-",
        "0",
        "01",
        "\n",
        "acgt",
        "中文字",
        "🚲",
        ["inter", "nation", "al"],
    ]
    for alphabet in alphabets * 10:
        word = "".join(rng.choices(alphabet, k=rng.randrange(400)))
        ids = library.encode(word).ids
        assert codec.encode([word]) == [struct.pack(f"<{len(ids)}I", *ids)]


def test_encoding_long_word_has_low_memory_overhead(path):
    codec = Codec(Path(path).read_bytes())
    word = "".join(random.Random(4).choices("acgt", k=10**5))
    tracemalloc.start()
    try:
        codec.encode([word])
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 25 * len(word)


def test_decoding_arbitrary_ids_matches_reference(spark, path, library):
    rng = random.Random(2)
    id_sequences = [rng.choices([*range(300), 50_256, 99_999], k=50) for _ in range(50)]
    rows = list(enumerate([*id_sequences, [], None, [None, -1, 64]]))
    decoded_df = decode(
        spark.createDataFrame(rows, "doc_id long, token_ids array<int>"), path
    )
    expected = library.decode_batch(id_sequences, skip_special_tokens=False)
    assert collect_by_doc_id(decoded_df, "decoded") == [*expected, "", "", "a"]


def test_token_id_and_decoded_text_digests_match_reference(
    spark, sample_dir, tmp_path, library
):
    texts = [None, "", *(row["text"] for row in read_stored_rows(sample_dir))]
    result_df = bpe_round_trip(spark, write_corpus(tmp_path, make_documents(texts)))
    expected = []
    for doc_id, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        decoded = library.decode(ids, False).encode()
        expected.append(
            (doc_id, len(ids), sha256(packed).hexdigest(), sha256(decoded).hexdigest())
        )
    assert values(result_df, *result_df.columns) == expected


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        encode(make_corpus_df(spark, []), tokenizer_path(COUNTING_TOKENIZER))
