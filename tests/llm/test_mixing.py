"""Tests for source mixing: target sizes, exact per-shard quota splits and the mixed output."""

from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokewise.llm.mixing import (
    MixPlan,
    MixConfig,
    permute_indices,
    get_shard_draw_ranges,
)
from spokewise.llm.queries import TRAINING_MIX, source_mix
from tests.compare import assert_same_rows, collect_records, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    make_document,
    make_documents,
    run_reference_sql_on_table,
    write_corpus,
)


def test_excess_is_redistributed_until_no_source_exceeds_its_cap():
    assert TRAINING_MIX.targets({"a": 10, "b": 150, "c": 40}) == {
        "a": 20,
        "b": 200,
        "c": 80,
    }
    assert TRAINING_MIX.targets({"a": 60, "b": 20, "c": 40}) == {
        "a": 90,
        "b": 30,
        "c": 60,
    }
    assert MixConfig({"a": 1}, size_factor=9).targets({"a": 5, "b": 5}) == {
        "a": 5,
        "b": 0,
    }
    with pytest.raises(ValueError, match="negative"):
        MixConfig({"a": -1}).targets({"a": 5})


@pytest.mark.parametrize("shards", [1, 7, 64])
def test_shards_get_balanced_loads_and_disjoint_quota_ranges(shards):
    quotas = np.array([5_000, 0, 1, 1_234])
    draw_ranges = [
        get_shard_draw_ranges(quotas, shards, shard, seed=5) for shard in range(shards)
    ]
    offsets, counts = map(np.array, zip(*draw_ranges))
    assert (counts.sum(axis=0) == quotas).all() and np.ptp(counts.sum(axis=1)) <= 1
    assert (offsets == counts.cumsum(axis=0) - counts).all()


def test_shard_counts_match_hypergeometric_mean_and_variance():
    counts = [
        get_shard_draw_ranges(np.array([300, 700]), 5, 3, seed)[1][0]
        for seed in range(2_000)
    ]
    assert np.mean(counts) == pytest.approx(60, rel=0.01)
    assert np.var(counts) == pytest.approx(200 * 0.3 * 0.7 * 800 / 999, rel=0.1)


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1_025])
def test_blocks_are_permuted(size):
    blocks = permute_indices(np.arange(size), size, [1, 2]).tolist()
    assert sorted(blocks) == list(range(size)) and (
        size < 64 or blocks != sorted(blocks)
    )


def test_source_weights_are_assigned_in_code_point_order_with_nulls_last(
    spark, tmp_path
):
    sources = ["B", "a", "Ｚ", "🚲", None]
    rows = [make_document(n, "one two", source=sources[n % 5]) for n in range(500)]
    tally_df = source_mix(spark, write_corpus(tmp_path, rows))
    totals_df = tally_df.groupBy("source", "target").agg(F.sum("taken").alias("taken"))
    assert values(totals_df, "source", "target", "taken") == [
        (None, 175, 174),
        ("B", 400, 400),
        ("a", 175, 174),
        ("Ｚ", 350, 350),
        ("🚲", 400, 400),
    ]


def test_every_source_is_within_half_a_document_of_its_target(
    spark, sample_dir, tmp_path
):
    for data_dir in (
        sample_dir,
        write_corpus(tmp_path, make_documents(EDGE_CASE_TEXTS)),
    ):
        tally = source_mix(spark, data_dir).toArrow()
        sizes = tally.select(["doc_id", "size", "source_size"])
        assert_same_rows(
            sizes, run_reference_sql_on_table("document_word_counts", data_dir)
        )
        for _, group in tally.to_pandas().groupby("source"):
            assert (
                abs(group["taken"].sum() - group["target"].max())
                <= group["size"].max() / 2
            )
            for sampled_size, size in zip(group["taken"], group["size"]):
                assert sampled_size in (0, size, 2 * size)


def test_small_source_meets_target_despite_large_document(spark):
    rows = [
        make_document(n, "w " * (400 if n < 12 else 3), source=str(n % 12))
        for n in range(3_000)
    ]
    config = MixConfig(lambda sources: range(20, 32), size_factor=1.5, max_epochs=2)
    totals = (
        MixPlan(make_corpus_df(spark, rows), config)
        .tally()
        .groupBy("target")
        .sum("taken")
        .collect()
    )
    assert len(totals) == 12 and all(
        abs(sampled_size - target) <= 1.5 for target, sampled_size in totals
    )


def get_sample_counts(plan: MixPlan) -> dict[int, int]:
    return {
        row["doc_id"]: row["taken"] // row["size"]
        for row in collect_records(plan.tally())
    }


@pytest.mark.usefixtures("many_partitions")
def test_mixed_rows_match_sample_counts_in_balanced_shuffled_shards(spark):
    sources = ["hot", "hot", "hot", "rare", "unwanted"]
    rows = [
        make_document(n, "w " * (1 + n % 19), source=sources[n % 5])
        for n in range(6_000)
    ]
    config = MixConfig(
        {"hot": 1, "rare": 1}, max_epochs=3, block_words=50, shard_words=10_000
    )
    plan = MixPlan(make_corpus_df(spark, rows), config)
    mixed_rows = collect_records(plan.documents())

    sample_counts = get_sample_counts(plan)
    assert Counter(row["doc_id"] for row in mixed_rows) == Counter(sample_counts)
    assert {sample_counts[n] for n in range(3, 6_000, 5)} == {2, 3}
    rows_by_shard = defaultdict(list)
    for row in mixed_rows:
        rows_by_shard[row["shard"]].append(row)
    assert len(rows_by_shard) == plan.shards == 6
    for shard_rows in rows_by_shard.values():
        assert shard_rows == sorted(shard_rows, key=lambda row: row["shuffle_key"])
        assert sum(row["n_chars"] / 2 for row in shard_rows) == pytest.approx(
            10_000, rel=0.05
        )
        assert np.mean(
            [row["source"] == "rare" for row in shard_rows]
        ) == pytest.approx(0.5, abs=0.15)

    repartitioned_plan = MixPlan(
        make_corpus_df(spark, rows[::-1]).repartition(3), config
    )
    assert_same_rows(repartitioned_plan.documents(), plan.documents())
    reseeded_plan = MixPlan(make_corpus_df(spark, rows), replace(config, seed=1))
    assert get_sample_counts(reseeded_plan) != sample_counts


def test_rejects_too_many_sources_instead_of_collecting_them(spark, monkeypatch):
    monkeypatch.setattr("spokewise.llm.mixing.MAX_SOURCES", 2)
    with pytest.raises(ValueError, match="at most 2 sources"):
        MixPlan(
            make_corpus_df(
                spark, [make_document(n, "w", source=str(n)) for n in range(3)]
            ),
            TRAINING_MIX,
        )
