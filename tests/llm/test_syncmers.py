"""Test closed syncmers against a naive implementation, and their use in passage matching."""

import numpy as np
import pytest

from spokewise.llm.syncmers import Syncmers, with_anchors, with_comparisons
from tests.compare import collect_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus_df,
    garbled,
    make_documents,
    generate_text,
)


def naive_syncmer_positions(data: bytes, k: int, s: int) -> list[int]:
    s_mers = [
        int.from_bytes(data[i : i + s], "little") for i in range(len(data) - s + 1)
    ]
    hashes = [s_mer * 0x9E3779B97F4A7C15 % 2**64 >> 32 for s_mer in s_mers]
    windows = [hashes[i : i + k - s + 1] for i in range(len(data) - k + 1)]
    return [
        i for i, window in enumerate(windows) if min(window) in (window[0], window[-1])
    ]


@pytest.mark.parametrize("k, s", [(24, 8), (15, 4), (5, 1), (9, 8)])
def test_anchors_are_k_mers_with_minimal_s_mer_at_either_end(k, s, monkeypatch):
    monkeypatch.setattr("spokewise.llm.syncmers._STRETCH_BYTES", 100)
    data = (generate_text(1) + garbled(1) + "a" * 99 + generate_text(1)).encode()
    positions, hashes, _ = Syncmers(k, s).anchors(data)
    assert positions.tolist() == naive_syncmer_positions(data, k, s)
    assert np.diff(positions).max() <= k - s
    k_mers = [data[i : i + k] for i in positions]
    assert (
        len(set(k_mers))
        == len(set(hashes))
        == len(set(zip(k_mers, hashes)))
        < len(k_mers)
    )


def test_only_identical_texts_share_a_fingerprint(spark):
    texts = [*EDGE_CASE_TEXTS, "Two words", generate_text(5), generate_text(5)]
    rows = collect_records(
        with_anchors(make_corpus_df(spark, make_documents(texts)), Syncmers()).orderBy(
            "doc_id"
        )
    )
    pairs = {(row["text"] or "", row["fingerprint"]) for row in rows}
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )
    assert [len(row["anchors"]) for row in rows[:4]] == [0, 0, 1, 1]
    positions = [anchor["position"] for anchor in rows[-1]["anchors"]]
    assert positions == naive_syncmer_positions(generate_text(5).encode(), 24, 8)


@pytest.fixture
def compared(spark):
    def compare(*pairs: tuple) -> list[dict]:
        rows = [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
        rows = spark.createDataFrame(rows, "doc_id long, text string, other string")
        return [
            comparisons[0]
            for comparisons in collect_by_doc_id(
                with_comparisons(rows, ["other"]), "comparisons"
            )
        ]

    return compare


def test_locates_moved_passage_in_both_texts(compared):
    passage = generate_text(1, 100, "es")
    text = generate_text(2, 100) + passage
    other = passage + generate_text(3, 100, "ru")
    (comparison,) = compared((text, other))
    (span,) = comparison["spans"]
    shared = text.encode()[span["start"] :][: span["length"]]
    assert shared == other.encode()[span["other_start"] :][: span["length"]]
    assert shared in passage.encode() and len(shared) >= len(passage.encode()) - 2 * (
        24 - 8
    )
    assert 0.15 < comparison["likeness"] < 0.4


def test_similarity_ranges_from_zero_for_unrelated_to_one_for_identical_texts(compared):
    text = generate_text(1, 400)
    identical = [
        (None, ""),
        ("a", "a"),
        ("ha " * 9_000,) * 2,
        (text, text),
        (garbled(1),) * 2,
    ]
    unrelated = [
        (None, text),
        (text, ""),
        ("a", "b"),
        (text, generate_text(2, 400, "es")),
    ]
    edited = [
        (text, text[:offset] + generate_text(3, 400, "pt")[offset:])
        for offset in (600, 1_400, 2_200)
    ]
    similarities = [
        comparison["likeness"]
        for comparison in compared(*identical, *unrelated, *edited)
    ]
    assert similarities[:9] == [1.0] * 5 + [0.0] * 4
    assert 0 < similarities[9] < similarities[10] < similarities[11] < 1
