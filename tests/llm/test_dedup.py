import random
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import EDGE_CASE_IDS, documents, prose, table, replace_words
from tillcast.llm import text_dedup
from tillcast.llm.components import connected_components, distinct_contents
from tillcast.llm.cross_polytope import HashFamily, hadamard
from tillcast.llm.embedding_dedup import CosineSettings, near_duplicate_vectors
from tillcast.llm.probminhash import ExactSimilarity, shingle, compute_signatures
from tillcast.llm.text_dedup import (
    DedupSettings,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tillcast.llm.words import character_mask, folding_table

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def reference_component_ids(num_nodes: int, edges) -> list[int]:
    labels = np.arange(num_nodes)
    for src, dst in edges:
        min_label, max_label = sorted(labels[[src, dst]])
        labels[labels == max_label] = min_label
    return labels.tolist()


def shingle_counts(text: str, width: int = 5) -> Counter:
    words = text.lower().split()
    return Counter(
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    )


def probability_jaccard(left: Counter, right: Counter) -> float:
    x, y = np.array([(left[key], right[key]) for key in left | right], float).T
    return sum(
        1 / np.maximum(x / a, y / b).sum() * n
        for (a, b), n in Counter(zip(x, y)).items()
        if a and b
    )


def rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return random unit vectors whose cosine similarity to the corresponding inputs is exactly ``cosine``."""
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= normalized * np.sum(orthogonal * normalized, axis=1, keepdims=True)
    return cosine * normalized + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def test_connected_components_on_long_path_and_random_graph(spark):
    rng = random.Random(0)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *[tuple(rng.choices(range(200, 500), k=2)) for _ in range(170)],
        (500, 500),
    ]
    actual = dict(
        connected_components(table(spark, "a bigint, b bigint", edges)).collect()
    )
    assert [actual.get(node, node) for node in range(501)] == reference_component_ids(
        501, edges
    )


def test_signatures_approximate_exact_weighted_similarity():
    texts = [
        "a b b c c c D",
        "a a a b c d",
        "a",
        "",
        prose(0, 900),
        prose(0, 700) + " x" * 60,
    ]
    folding = folding_table(~character_mask(r"\s"))
    shingles = shingle(texts, folding, 1)
    signatures = compute_signatures(shingles, 4_096)
    exact = ExactSimilarity(shingles)
    assert np.array_equal(
        signatures[1], compute_signatures(shingle(texts[1:2], folding, 1), 4_096)[0]
    )
    for i, j in combinations(range(len(texts)), 2):
        similarity = probability_jaccard(
            shingle_counts(texts[i], 1), shingle_counts(texts[j], 1)
        )
        exact.focus(i)
        assert exact.to(j) == pytest.approx(similarity)
        assert exact.upper_bounds(np.array([j]))[0] >= similarity - 1e-12
        assert np.mean(signatures[i] == signatures[j]) == pytest.approx(
            similarity, abs=0.03
        )


def test_text_clusters_match_brute_force_with_small_tiles(spark, never_broadcast):
    rng = random.Random(0)
    edits = [
        {rng.randrange(100): f"edit{n}" for _ in range(1 + n % 3)} for n in range(90)
    ]
    texts = [
        *[replace_words(prose(0, 100), edit) for edit in edits],
        *[
            replace_words(prose(1, 100), {10 * step: "drift" for step in range(n)})
            for n in range(10)
        ],
        *[f"{prose(2, 70)} {prose(n, 20)}" for n in range(100, 130)],
        *["spam " * 200 + prose(n, 10) for n in (3, 4)],
        *[
            prose(5, 12),
            prose(5, 14),
            prose(6),
            prose(6),
            prose(6).upper(),
            "so short",
            "So\nshort",
            "so short too",
        ],
    ]
    rng.shuffle(texts)
    counts = [shingle_counts(text) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (i, j)
        for i, j in pairs
        if probability_jaccard(counts[i], counts[j]) > 0.8 - 1e-9
    ]
    clusters = reference_component_ids(len(texts), edges)
    actual = near_duplicate_classes(
        documents(spark, texts), DedupSettings(part_bytes=20_000)
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (n, root, clusters.count(root), n == root) for n, root in enumerate(clusters)
    ]


def test_large_cluster_with_outlier_pivot_resolves_without_pairwise_tiles(spark):
    outlier = replace_words(prose(0, 300), dict.fromkeys(range(0, 300, 30), "other"))
    docs = documents(
        spark, [outlier, *[f"{prose(0, 300)} copy{n}" for n in range(400)]]
    )

    def assign_nodes_in_id_order(*args):
        return distinct_contents(*args).withColumn("node", col("first_id"))

    with (
        patch.object(text_dedup, "distinct_contents", assign_nodes_in_id_order),
        patch.object(
            text_dedup, "_unsettled_tiles", wraps=text_dedup._unsettled_tiles
        ) as unsettled_tiles_spy,
    ):
        cluster_sizes = near_duplicate_classes(docs).groupBy("class_id").count()
    assert dict(cluster_sizes.collect()) == {0: 1, 1: 400}
    assert dict(unsettled_tiles_spy.call_args.args[1].collect()) == dict.fromkeys(
        range(2, 401), 1
    )


def test_dedup_keeps_one_row_per_cluster_on_edge_cases(odd_docs, no_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 4, 5, 5, None, *EDGE_CASE_IDS[-2:]]
    )
    assert drop_near_duplicates(no_docs).collect() == []


def test_fast_transform_matches_hadamard_matrix():
    matrix = np.array(
        [
            [(-1) ** (row & column).bit_count() for column in range(16)]
            for row in range(16)
        ]
    )
    assert np.array_equal(hadamard(np.eye(16)[None])[0], matrix)


@pytest.mark.parametrize(("length", "vectors"), [(64, 10**4), (300, 10**9)])
def test_lsh_recall_at_threshold_holds_across_table_sizes(length, vectors):
    rng = np.random.default_rng(0)
    family = HashFamily.sized_for(vectors, 0.95, 1e-3, probes=4, seed=0)
    base_vectors = rng.normal(size=(500, length))
    buckets = family.buckets(base_vectors)
    neighbor_buckets = family.buckets(rotate_vectors(base_vectors, 0.95, rng))
    assert (
        np.mean(
            [
                bool(set(left) & set(right))
                for left, right in zip(buckets, neighbor_buckets)
            ]
        )
        > 0.99
    )
    assert len(np.unique(buckets)) > 0.999 * buckets.size


def test_vector_duplicates_match_brute_force_with_small_tiles(spark, never_broadcast):
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(100, 48))
    chain = [rng.normal(size=(1, 48))]
    for _ in range(12):
        chain.append(rotate_vectors(chain[-1], 0.96, rng))
    cluster = rotate_vectors(np.repeat(base_vectors[:1], 150, axis=0), 0.975, rng)
    near_threshold = [
        rotate_vectors(base_vectors[:20], 0.9501, rng),
        rotate_vectors(base_vectors[20:40], 0.9499, rng),
    ]
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                *chain,
                cluster,
                cluster[:9],
                base_vectors[50:52] * 3,
                *near_threshold,
            ]
        )
    )

    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = normalized @ normalized.T >= 0.95
    components = reference_component_ids(len(vectors), np.argwhere(adjacency))
    df = table(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    settings = CosineSettings(miss_rate=1e-7, part_rows=30)
    expected = [
        (n, adjacency[n].sum() - 1, root, n == root)
        for n, root in enumerate(components)
    ]
    assert (
        sorted(map(tuple, near_duplicate_vectors(df, settings).collect())) == expected
    )


def test_vector_dedup_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    valid_rows = [
        (20, [1e200, 1e200]),
        (21, [1e-200, 1e-200]),
        (None, [2.0, 2.0]),
        (22, [1.0, 1.0, 0.0]),
    ]
    valid_rows += [(23, [-5.0])] * 2
    df = table(
        spark, VECTOR_SCHEMA, [*enumerate(invalid_vectors * 2), *valid_rows]
    ).selectExpr("*", "1 as node", "2 as vector")
    expected = [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (None, 2, 20, False),
        (22, 0, 22, True),
    ]
    expected += [(23, 1, 23, True)] * 2
    singletons = [(n, 0, n, True) for n in range(12)]
    assert Counter(map(tuple, near_duplicate_vectors(df).collect())) == Counter(
        singletons + expected
    )
    assert near_duplicate_vectors(table(spark, VECTOR_SCHEMA, [])).collect() == []
