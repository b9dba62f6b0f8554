"""Tests for hierarchical hash sharding: balance, limited key movement and contiguous slots."""

import re
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from spokewise.llm.queries import document_shards
from spokewise.llm.sharding import (
    Topology,
    with_shard,
    with_shard_and_slot,
    write_shards,
)
from tests.compare import get_executed_plan, collect_records, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus_df,
    make_document,
    make_documents,
    write_corpus,
)

NUM_KEYS = 100_000


def assign_shards(spark, topology: Topology) -> np.ndarray:
    return np.array(
        collect_by_doc_id(
            with_shard(spark.range(NUM_KEYS).toDF("doc_id"), topology), "shard"
        )
    )


def assert_balanced(shards: np.ndarray, topology: Topology) -> None:
    expected = NUM_KEYS * np.array(topology.weights) / sum(topology.weights)
    assert (abs(np.bincount(shards) - expected) <= 4.5 * np.sqrt(expected)).all()


@pytest.mark.parametrize("count", [1, 16, 19, 40])
def test_adding_shard_rebalances_keys_only_to_new_shard(spark, count):
    topology = Topology.even(count)
    before = assign_shards(spark, topology)
    after = assign_shards(spark, topology.grown())
    assert_balanced(before, topology)
    assert_balanced(after, topology.grown())
    assert set(after[before != after]) == {count}


def test_increasing_shard_weight_moves_keys_only_to_its_region_rack_or_shard(spark):
    topology = Topology((1.0, 2.0, 0.5) * 4, shards_per_rack=2, racks_per_region=2)
    reweighted = replace(topology, weights=(4.0, *topology.weights[1:]))
    before = assign_shards(spark, topology)
    after = assign_shards(spark, reweighted)
    assert_balanced(before, topology)
    assert_balanced(after, reweighted)
    region_changed = before // 4 != after // 4
    rack_changed = before // 2 != after // 2
    assert set(after[region_changed]) == {0, 1, 2, 3}
    assert set(after[rack_changed & ~region_changed]) == {0, 1}
    assert set(after[(before != after) & ~rack_changed]) == {0}


@pytest.mark.usefixtures("many_partitions")
def test_slots_are_contiguous_regardless_of_keys_and_partitioning(spark):
    ids = [*range(-1_000, 5_000), 7, 7, None, None, 2**63 - 1]
    df = make_corpus_df(spark, [make_document(doc_id, "same") for doc_id in ids])
    topology = Topology.even(3)
    assignments = values(with_shard_and_slot(df, topology), "shard", "slot", "doc_id")
    slots_by_shard = defaultdict(list)
    for shard, slot, _ in assignments:
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert Counter(doc_id for _, _, doc_id in assignments) == Counter(ids)
    repartitioned_df = with_shard_and_slot(df.repartition(5), topology)
    assert values(repartitioned_df, "shard", "slot", "doc_id") == assignments


def test_shards_are_written_in_slot_order(spark, target):
    write_shards(spark.range(500).toDF("doc_id"), target, Topology.even(3))
    for shard in range(3):
        files = sorted(Path(target).glob(f"shard={shard}/part-*"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots and slots == list(range(len(slots)))
    assert spark.read.parquet(target).count() == 500


def test_computes_record_sizes_and_checksums_without_python_udfs(spark, tmp_path):
    result_df = document_shards(
        spark, write_corpus(tmp_path, make_documents(EDGE_CASE_TEXTS))
    )
    for row, text in zip(
        collect_records(result_df.orderBy("doc_id")), EDGE_CASE_TEXTS, strict=True
    ):
        content = (text or "").encode()
        assert (row["size"], row["text_crc32"]) == (
            len(content) + 16,
            zlib.crc32(content),
        )
        assert row["shard"] in range(40) and row["grown_shard"] in (row["shard"], 40)
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition", get_executed_plan(result_df)
    )


@pytest.mark.parametrize("weights", [(), (1.0, 0.0), (float("nan"),)])
def test_topology_requires_positive_weights(weights):
    with pytest.raises(ValueError, match="positive"):
        Topology(weights)
