"""Test token counts against the tokenizer libraries, across segmentation and batching settings."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from spokewise.llm.queries import COUNTING_TOKENIZER, token_counts
from spokewise.llm.token_counts import (
    iter_balanced_batches,
    counter_for,
    with_token_counts,
)
from spokewise.llm.vocabularies import TOKENIZER_DIR_ENV_VAR, tokenizer_path
from spokewise.llm.workers import iter_segments
from tests.compare import get_executed_plan, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus_df,
    make_documents,
    read_stored_rows,
)


def reference_token_counts(path: str, texts: list[str | None]) -> list[int]:
    texts = [text or "" for text in texts]
    if path.endswith(".model"):
        return list(map(len, SentencePieceProcessor(model_file=path).encode(texts)))
    return list(
        map(
            len, Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
        )
    )


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_splitting_at_every_safe_boundary_preserves_counts(spark, name):
    path = tokenizer_path(name)
    documents_df = make_corpus_df(spark, make_documents(EDGE_CASE_TEXTS))
    counts_df = with_token_counts(
        documents_df, path, segment_chars=1, batch_bytes=10_000
    )
    assert collect_by_doc_id(counts_df, "n_tokens") == reference_token_counts(
        path, EDGE_CASE_TEXTS
    )
    assert "Exchange" not in get_executed_plan(counts_df)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_text_without_whitespace_is_split_at_punctuation(name):
    path = tokenizer_path(name)
    fragments = [*"abΣZ19中のカ,.;:/\"，。、'\u0301\u3099", "'s", "<|endoftext|>"]
    text = "".join(random.Random(1).choices(fragments, k=20_000))
    counter = counter_for(".json", Path(path).read_bytes())
    segments = list(iter_segments(text, counter.boundary, 1))
    assert max(map(len, segments)) < 500
    assert [counter.lengths(pa.array(segments)).sum()] == reference_token_counts(
        path, [text]
    )


def test_text_is_not_split_when_normalizer_spans_whitespace(spark, tmp_path):
    spec = json.loads(Path(tokenizer_path("byte_bpe_50k.json")).read_bytes())
    spec["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "a b"},
        "content": "",
    }
    path = tmp_path / "joining.json"
    texts = ["a ba ba b c"]
    path.write_text(json.dumps(spec))
    counts_df = with_token_counts(
        make_corpus_df(spark, make_documents(texts)), str(path), segment_chars=1
    )
    assert (
        collect_by_doc_id(counts_df, "n_tokens")
        == reference_token_counts(str(path), texts)
        == [1]
    )


def test_sample_counts_match_reference_tokenizer(spark, sample_dir):
    rows = read_stored_rows(sample_dir)
    counts = reference_token_counts(
        tokenizer_path(COUNTING_TOKENIZER), [row["text"] for row in rows]
    )
    result = token_counts(spark, sample_dir)
    assert values(result, "doc_id", "n_bytes", "n_tokens", "over_limit") == [
        (row["doc_id"], len(row["text"].encode()), count, count > 2048)
        for row, count in zip(rows, counts)
    ]


def test_batches_are_balanced_by_bytes_not_row_count():
    texts = ["x" * 100] * 5 + ["é"] * 250
    batches = [
        batch.to_pylist() for batch in iter_balanced_batches(pa.array(texts), 600)
    ]
    assert batches == [texts[:5], texts[5:]]


def test_rejects_unknown_format_and_unset_tokenizer_dir(spark, monkeypatch):
    with pytest.raises(ValueError, match="neither"):
        with_token_counts(
            make_corpus_df(spark, []), tokenizer_path("byte_bpe_50k.tiktoken")
        )
    monkeypatch.delenv(TOKENIZER_DIR_ENV_VAR)
    with pytest.raises(ValueError, match=TOKENIZER_DIR_ENV_VAR):
        tokenizer_path(COUNTING_TOKENIZER)
