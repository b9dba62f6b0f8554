"""Weighted rendezvous hashing over regions, racks and shards, using only built-in functions.

Each key is routed down the tree. At each level, every child samples an exponential wait time from a
hash of the key, with a rate equal to its weight, and the child with the minimum is selected. Each
shard therefore receives keys in proportion to its weight. Changing a weight affects only the
samples on the path to that shard: keys move into, out of or within the reweighted subtrees, and
never between other subtrees.

The last rack and region may have vacant shard positions. These are sampled like real shards, and if
one has the minimum, its parent's wait time increases by the gap to the earliest real shard. The
exponential distribution is memoryless, so the proportions stay exact, and filling a vacancy moves
keys only to the new shard.
"""

from dataclasses import dataclass, replace
from math import ceil, inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.llm.frames import unwrap_rows, with_shuffled_offset, wrap_rows

_REGION, _RACK, _SHARD = range(3)


@dataclass(frozen=True)
class Topology:
    """A hierarchy that assigns shards to racks, and racks to regions, in index order.

    Attributes:
        weights: Each shard's relative share of the keys.
        planned_weight: The weight of shards added in the future.
    """

    weights: tuple[float, ...]
    shards_per_rack: int = 4
    racks_per_region: int = 4
    planned_weight: float = 1.0
    seed: int = 0

    def __post_init__(self):
        if not self.weights or not all(
            0 < w < inf for w in (*self.weights, self.planned_weight)
        ):
            raise ValueError("there must be a shard, and every weight must be positive")
        if min(self.shards_per_rack, self.racks_per_region) < 1:
            raise ValueError("racks and regions must have room for something")

    @classmethod
    def even(cls, num_shards: int) -> "Topology":
        return cls((1.0,) * num_shards)

    def grown(self) -> "Topology":
        """Return a copy of this topology with one more shard."""
        return replace(self, weights=(*self.weights, self.planned_weight))

    def span(self, level: int) -> int:
        """Return the shard capacity of one node at `level`."""
        return (self.racks_per_region * self.shards_per_rack, self.shards_per_rack, 1)[
            level
        ]

    def nodes(self, level: int) -> int:
        """Return the number of nodes at `level` that contain at least one real shard."""
        return ceil(len(self.weights) / self.span(level))

    def siblings(self, level: int) -> int:
        return (self.nodes(_REGION), self.racks_per_region, self.shards_per_rack)[level]

    def node_weights(self, level: int) -> list[float]:
        """Return the weight of every node at `level`, including vacant positions."""
        capacity = self.nodes(_REGION) * self.span(_REGION)
        span = self.span(level)
        weights = [
            *self.weights,
            *[self.planned_weight] * (capacity - len(self.weights)),
        ]
        return [
            float(sum(weights[start : start + span]))
            for start in range(0, capacity, span)
        ]


def _least(values: list[Column]) -> Column:
    return F.array_min(F.array(*values))


class _NodeWaitTimes:
    """Builds per-node exponential wait time expressions for the `key` column."""

    def __init__(self, tree: Topology):
        self._tree = tree
        self._weights = [
            F.lit(tree.node_weights(level)) for level in (_REGION, _RACK, _SHARD)
        ]

    def _draw(self, level: int, node: Column) -> Column:
        hashed = F.xxhash64(F.lit(self._tree.seed), "key", F.lit(level), node)
        uniform = (F.shiftrightunsigned(hashed, 11) + 1) / 2.0**53
        return -F.log(uniform) / self._weights[level][node]

    def _delay(self, level: int) -> Column:
        """Return the extra wait time that vacant positions add to the last node at `level`."""
        tree = self._tree
        if len(tree.weights) % tree.span(level) == 0:
            return F.lit(0.0)
        child_level = level + 1
        first_child = (tree.nodes(level) - 1) * tree.siblings(child_level)
        waits = [
            self._draw(child_level, F.lit(first_child + i))
            for i in range(tree.siblings(child_level))
        ]
        *full_node_waits, last_wait = waits[: tree.nodes(child_level) - first_child]
        return _least(
            [*full_node_waits, last_wait + self._delay(child_level)]
        ) - _least(waits)

    def descend(self, df: DataFrame, name: str) -> DataFrame:
        """Add each key's shard as column `name`, selecting a region, then a rack, then a shard."""
        df = df.withColumn(name, F.lit(0))
        for level in (_REGION, _RACK, _SHARD):
            fanout, last_node = self._tree.siblings(level), self._tree.nodes(level) - 1
            candidates = []
            for node in (F.col(name) * fanout + i for i in range(fanout)):
                delay = (
                    F.when(node < last_node, 0.0)
                    .when(node == last_node, F.col("delay"))
                    .otherwise(inf)
                )
                wait = self._draw(level, node) + delay
                candidates.append(F.struct(wait.alias("wait"), node.alias("node")))
            df = df.withColumn("delay", self._delay(level))
            # explode stops the optimizer from inlining this level into every next-level expression.
            df = df.withColumn(name, F.explode(F.array(_least(candidates)["node"])))
        return df.drop("delay")


def with_shard(
    df: DataFrame, tree: Topology, key_column: str = "doc_id", name: str = "shard"
) -> DataFrame:
    """Add each row's shard number as column `name`, without a shuffle.

    Assignment depends only on the key and topology, so rows with the same text or source are
    distributed like any others. Rows with equal keys share a shard, as do all rows with a null key.
    """
    return unwrap_rows(
        _NodeWaitTimes(tree).descend(wrap_rows(df, key=F.col(key_column)), name), name
    )


def with_shard_and_slot(
    df: DataFrame, tree: Topology, key_column: str = "doc_id"
) -> DataFrame:
    """Add `shard` (see `with_shard`) and `slot`, the zero-based row number within the shard.

    Slots are ordered by key hash, giving each shard a deterministic pseudorandom order. Slots are
    unique within a shard, and rows with equal keys get consecutive slots. There are no restrictions
    on other columns. Empty input produces empty output.
    """
    sharded_df = _NodeWaitTimes(tree).descend(
        wrap_rows(df, key=F.col(key_column)), "shard"
    )
    sort_key = F.xxhash64(F.lit(tree.seed), "key")
    numbered_df = with_shuffled_offset(sharded_df, "shard", sort_key, "key", F.lit(1))
    return unwrap_rows(numbered_df.withColumnRenamed("offset", "slot"), "shard", "slot")


def write_shards(
    df: DataFrame, path: str, tree: Topology, key_column: str = "doc_id"
) -> None:
    """Write a new Parquet table partitioned by shard, with a contiguous slot range per file."""
    sharded_df = with_shard_and_slot(df, tree, key_column)
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
