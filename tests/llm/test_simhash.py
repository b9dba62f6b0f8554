"""Test SimHash clustering against a brute-force pairwise comparison, across tiling settings."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from spokewise.llm.components import connected_components
from spokewise.llm.queries import simhash_groups
from spokewise.llm.simhash import (
    SimHash,
    build_bucket_masks,
    drop_near_duplicates,
    cluster_fingerprints,
)
from tests.compare import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    make_document,
    make_documents,
    generate_text,
    read_stored_rows,
    write_corpus,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def naive_connected_components(fingerprints: list[int], radius: int = 3) -> list[int]:
    """Label each fingerprint with the lowest index in its connected component."""
    bits = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= radius
    labels = np.arange(len(bits))
    while (
        (new_labels := np.where(adjacency, labels, len(bits)).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return labels.tolist()


def test_groups_match_brute_force(spark, sample_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1] + " more",
        *(row["text"] for row in read_stored_rows(sample_dir)),
    ]
    fingerprints = list(map(plain_fingerprint, texts))
    hex_fingerprints = map("{:016x}".format, fingerprints)
    expected = zip(
        range(len(texts)), hex_fingerprints, naive_connected_components(fingerprints)
    )
    result = simhash_groups(spark, write_corpus(tmp_path, make_documents(texts)))
    assert values(result, *result.columns) == list(expected)


@pytest.mark.parametrize(
    "settings",
    [
        SimHash(parts=1, tile_size=16),
        SimHash(parts=3, tile_size=4),
        SimHash(parts=2, radius=5),
        SimHash(radius=0),
        SimHash(bucket_bits=3, tile_size=8),
        SimHash(bucket_bits=24, parts=2),
    ],
)
def test_tiling_preserves_connected_components(spark, settings):
    rng = random.Random(4)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]
    for _ in range(1_200):
        flipped_bits = rng.sample(range(64), rng.randint(1, 6))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = sorted(set(fingerprints))
    signed = np.array(fingerprints, np.uint64).view(np.int64)

    components_df = cluster_fingerprints(
        spark.createDataFrame(pa.table({"fingerprint": signed})), settings
    )
    labels = dict(values(components_df, "fingerprint", "component"))
    first_indices = {}
    groups = [
        first_indices.setdefault(labels.get(fp, fp), i)
        for i, fp in enumerate(signed.tolist())
    ]
    assert groups == naive_connected_components(fingerprints, settings.radius)


@pytest.mark.parametrize("radius", range(4))
def test_at_least_one_bucket_mask_excludes_all_differing_bits(radius):
    diffs = np.array(
        list(map(sum, combinations([2**bit for bit in range(64)], radius))), np.uint64
    )
    for bucket_bits in range(65):
        masks = np.array(build_bucket_masks(bucket_bits, radius), np.uint64)
        assert (diffs[:, None] & masks == 0).any(axis=1).all()


def test_24_bit_buckets_need_ten_masks_and_max_radius_disables_bucketing():
    assert [mask.bit_count() for mask in build_bucket_masks(24, radius=3)] == [24] * 10
    assert build_bucket_masks(24, radius=64) == [0]


def test_connected_components_contracts_graph_exceeding_task_edge_limit(spark):
    chain = random.Random(3).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((1_000, n) for n in range(1_001, 2_500)),
        (-1, -2),
    ]
    edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), ["a", "b"]))
    labels = dict(
        values(connected_components(edges_df, task_edges=60), "node", "component")
    )
    for nodes in (chain, range(1_000, 2_500), (-1, -2)):
        (label,) = {labels.get(node, node) for node in nodes}
        assert label in nodes


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    long_text = generate_text(1, 5_000)
    rows = [make_document(n, long_text) for n in range(10, 1_510)] + [
        make_document(9, f"{long_text.upper()} too")
    ]
    rows += [make_document(None, generate_text(2)), make_document(3, generate_text(2))]
    rows += [
        make_document(4, generate_text(3)),
        make_document(4, generate_text(3)),
        make_document(4, generate_text(4)),
    ]
    rows += [make_document(None, generate_text(5))] * 2 + [
        make_document(6, None),
        make_document(7, " "),
    ]
    deduplicated_df = drop_near_duplicates(make_corpus_df(spark, rows))
    assert values(deduplicated_df, "doc_id") == [(None,), (3,), (4,), (4,), (6,), (9,)]
