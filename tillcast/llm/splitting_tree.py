"""Allocate exact per-source block quotas to equal-sized shards, as if all blocks had been globally shuffled.

The root of a binary tree over the shards holds every source's quota. Each node samples its left child's share of the
blocks without replacement, using a multivariate hypergeometric draw over the sources. The right child gets the
remainder. Only counts are propagated down the tree, and every draw is determined by the seed and the node, so any
branch can be recomputed independently.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    call_function,
    ceil,
    col,
    collect_list,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tillcast.llm.frames import let, named_struct
from tillcast.session import get_cpu_bound_partition_count

# Each node stores its sources in one array. Above this limit, sources are hashed into buckets with one tree each.
SOURCES_PER_TREE = 512

# Truncate the distribution at this many standard deviations, plus this many blocks, from the mean.
_TAIL = 9

_LEVELS_PER_STAGE = 8


def allocate_quotas(quotas: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Split each source's ``quota`` across shards, returning ``shard``, ``source``, ``first`` and ``blocks``.

    A source's ranges ``[first, first + blocks)`` cover ``[0, quota)`` exactly once. Shard sizes differ by at most one
    block per tree.
    """
    quotas, num_partitions = quotas.filter("quota > 0"), get_cpu_bound_partition_count(
        quotas.sparkSession
    )
    tree_id = pmod(xxhash64("source"), lit(quotas.count() // SOURCES_PER_TREE + 1))
    root_run = struct(
        "source",
        lit(0).cast("bigint").alias("first"),
        col("quota").cast("bigint").alias("blocks"),
    )
    nodes = quotas.groupBy(tree_id.alias("tree")).agg(
        sort_array(collect_list(root_run)).alias("runs")
    )
    nodes = nodes.withColumns({"low": lit(0), "high": lit(num_shards)})
    children = _split_node(seed)
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = nodes.select("tree", inline(children))
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(num_partitions, "tree", "low")
    return nodes.select(col("low").alias("shard"), inline("runs"))


def hypergeometric(
    population: Column, successes: Column, draws: Column, key: Column
) -> Column:
    """Sample how many of the ``successes`` in ``population`` appear in ``draws`` draws without replacement.

    The result is deterministic for a given ``key``. Uses single-pass weighted reservoir sampling of one outcome,
    computing each outcome's weight from the previous one.
    """
    mean = draws.cast("double") * successes / population
    max_deviation = _TAIL * (
        sqrt(mean * (1 - successes / population) * (1 - draws / population)) + 1
    )
    lower_bound = greatest(
        floor(mean - max_deviation), draws + successes - population, lit(0)
    )
    upper_bound = least(ceil(mean + max_deviation), draws, successes)

    def update_reservoir(state: Column, k: Column) -> Column:
        total = state["total"] + state["weight"]
        uniform = shiftrightunsigned(xxhash64(key, k), 11) / float(1 << 53)
        pmf_ratio = (
            (successes - k)
            / (k + 1)
            * (draws - k)
            / (population - successes - draws + k + 1)
        )
        chosen = when(uniform * total < state["weight"], k).otherwise(state["chosen"])
        return named_struct(
            chosen=chosen, total=total, weight=state["weight"] * pmf_ratio
        )

    initial_state = named_struct(chosen=lower_bound, total=lit(0.0), weight=lit(1.0))
    return aggregate(
        sequence(lower_bound, upper_bound),
        initial_state,
        update_reservoir,
        lambda state: state["chosen"],
    )


def _split_node(seed: int) -> Column:
    """Split the node covering shards ``[low, high)`` and return its non-empty children."""
    low = col("low")
    high = col("high")
    runs = col("runs")
    mid = shiftright(low + high, 1)

    def sample_source(state: Column, run: Column) -> Column:
        key = xxhash64(lit(seed), low, high, run["source"])
        return let(
            hypergeometric(state["population"], run["blocks"], state["draws"], key),
            lambda left_count: named_struct(
                population=state["population"] - run["blocks"],
                draws=state["draws"] - left_count,
                drawn=array_append(state["drawn"], left_count),
            ),
        )

    def sample_left_counts(total_blocks: Column) -> Column:
        left_blocks = call_function("div", total_blocks * (mid - low), high - low)
        initial_state = named_struct(
            population=total_blocks,
            draws=left_blocks,
            drawn=array().cast("array<bigint>"),
        )
        return aggregate(
            runs, initial_state, sample_source, lambda state: state["drawn"]
        )

    def build_children(left_counts: Column) -> Column:
        def build_right_run(run: Column, left_count: Column) -> Column:
            return named_struct(
                source=run["source"],
                first=run["first"] + left_count,
                blocks=run["blocks"] - left_count,
            )

        def build_node(start: Column, stop: Column, child_runs: Column) -> Column:
            return named_struct(
                low=start,
                high=stop,
                runs=F.filter(child_runs, lambda run: run["blocks"] > 0),
            )

        left = build_node(
            low,
            mid,
            zip_with(
                runs, left_counts, lambda run, count: run.withField("blocks", count)
            ),
        )
        right = build_node(mid, high, zip_with(runs, left_counts, build_right_run))
        return F.filter(array(left, right), lambda child: size(child["runs"]) > 0)

    total_blocks = aggregate(
        runs, lit(0).cast("bigint"), lambda acc, run: acc + run["blocks"]
    )
    return let(let(total_blocks, sample_left_counts), build_children)
