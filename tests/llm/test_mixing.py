import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import documents, prose, table
from tillcast.llm import splitting_tree
from tillcast.llm.mixing import MixSettings, cycled_weights, mix, plan_mix
from tillcast.llm.splitting_tree import allocate_quotas, hypergeometric

SMALL_MIX_SETTINGS = MixSettings(block_words=50, shard_blocks=40, least_shards=3)


def test_samples_follow_hypergeometric_distribution(spark):
    def sample(*params: int):
        return hypergeometric(
            *[lit(param).cast("bigint") for param in params], col("id")
        )

    small, large = np.array(
        spark.range(4_000)
        .select(sample(20, 7, 10), sample(10**10, 4_000, 5 * 10**9))
        .collect()
    ).T
    expected_pmf = [
        math.comb(7, k) * math.comb(13, 10 - k) / math.comb(20, 10) for k in range(8)
    ]
    assert np.bincount(small, minlength=8) / len(small) == pytest.approx(
        expected_pmf, abs=0.025
    )
    assert (large.mean(), large.std()) == pytest.approx(
        (2_000, math.sqrt(1_000)), abs=2
    )


@pytest.mark.parametrize(
    ("shards", "sources_per_tree", "trees"), [(300, 512, 1), (7, 2, 3)]
)
def test_allocates_each_block_once_across_balanced_shards(
    spark, monkeypatch, shards, sources_per_tree, trees
):
    monkeypatch.setattr(splitting_tree, "SOURCES_PER_TREE", sources_per_tree)
    quotas = {"a": 9_000, "b": 2_000, "c": 1, "d": 0, "e": 77}
    blocks_by_source = defaultdict(list)
    shard_sizes = Counter()
    for row in allocate_quotas(
        table(spark, "source string, quota bigint", quotas.items()), shards, seed=1
    ).collect():
        blocks_by_source[row.source] += range(row["first"], row["first"] + row.blocks)
        shard_sizes[row.shard] += row.blocks
    assert all(
        sorted(blocks_by_source[source]) == list(range(quota))
        for source, quota in quotas.items()
    )
    assert (
        sorted(shard_sizes) == list(range(shards))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= trees
    )


def test_sources_reach_capped_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    doc_counts = {"B": 300, "a": 4, "b": 90, "é": 30, None: 22}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    docs_df = documents(
        spark,
        [prose(seed, rng.randint(1, 90)) for seed in range(len(sources))],
        sources=sources,
    )
    weights_df = cycled_weights(docs_df)
    assert dict(weights_df.collect()) == {"B": 1, "a": 2, "b": 3, "é": 1, None: 2}

    plan = sorted(plan_mix(docs_df, weights_df, SMALL_MIX_SETTINGS).collect())
    sizes = {
        source: sum(row.size for row in plan if row.source == source)
        for source in doc_counts
    }
    unit_target = (sum(sizes.values()) - 3 * sizes["a"] - 3 * sizes[None]) / 5
    targets = {
        "B": unit_target,
        "a": 3 * sizes["a"],
        "b": 3 * unit_target,
        "é": unit_target,
        None: 3 * sizes[None],
    }
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert [(row.source_size, row.target) for row in source_rows] == [
            (sizes[source], pytest.approx(target))
        ] * len(source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        epochs = target / sizes[source]
        assert {row.taken / row.size for row in source_rows} <= {
            math.floor(epochs),
            math.ceil(epochs),
        }
    assert (
        sorted(
            plan_mix(
                docs_df.repartition(5, "text"), weights_df, SMALL_MIX_SETTINGS
            ).collect()
        )
        == plan
    )


def test_mix_returns_planned_rows_for_edge_case_documents(odd_docs, never_broadcast):
    weights_df = cycled_weights(odd_docs)
    mix_settings = MixSettings(share=3)
    mixed_df = mix(odd_docs, weights_df, mix_settings, name="part")
    assert mixed_df.columns == [*odd_docs.columns, "part"]
    non_blank_rows = [
        tuple(row) for row in odd_docs.collect() if (row.text or "").strip()
    ]
    assert Counter(tuple(row)[:-1] for row in mixed_df.collect()) == Counter(
        non_blank_rows * 3
    )
    assert not re.search(
        "Python|Arrow|Pandas", mixed_df._jdf.queryExecution().executedPlan().toString()
    )


def test_handles_unweighted_sources_and_empty_input(spark, no_docs):
    docs_df = documents(
        spark, ["one two", "three\xa0four\vfive", None], sources=["in", "out", "in"]
    )
    weights_df = table(
        spark, "source string, weight double", [("in", 1.0), ("absent", 5.0)]
    )
    plan_df = plan_mix(docs_df, weights_df, SMALL_MIX_SETTINGS).select(
        "doc_id", "size", "target", "taken"
    )
    assert sorted(map(tuple, plan_df.collect())) == [
        (0, 2, 4.0, 4),
        (1, 2, 0.0, 0),
        (2, 0, 4.0, 0),
    ]
    assert mix(no_docs, cycled_weights(no_docs), SMALL_MIX_SETTINGS).collect() == []
