"""Tests comparing the learned nearest-neighbour index with brute-force search."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from holdfast.llm.neighbours import PartitionIndex
from holdfast.llm.queries import nearest_embeddings
from holdfast.llm.router import partition_graph, build_knn_graph
from tests.llm import samples

COLUMNS = "vec_id bigint, embedding array<float>"


def check_and_compute_recall(
    results: list, vectors: np.ndarray, query_ids: range, k: int
) -> float:
    """Check ranks, order and scores, and return recall@k against brute-force search."""
    by_query, hits = defaultdict(list), 0
    for query_id, *rest in sorted(results):
        by_query[query_id].append(rest)
    assert list(by_query) == list(query_ids)
    for query_id, rows in by_query.items():
        ranks, ids, scores = map(list, zip(*rows))
        exact_scores = (vectors * vectors[query_id]).sum(axis=1)
        exact_ranking = [
            vec_id
            for vec_id in np.argsort(-exact_scores, kind="stable")
            if vec_id != query_id
        ]
        assert ranks == list(range(1, k + 1)) and ids == [
            vec_id for vec_id in exact_ranking if vec_id in ids
        ]
        assert scores == pytest.approx(exact_scores[ids], rel=1e-12)
        hits += len(set(ids) & set(exact_ranking[:k]))
    return hits / (k * len(query_ids))


def _make_clustered_vectors(num_clusters: int, cluster_size: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    points = (
        rng.normal(size=(num_clusters, 24)).repeat(cluster_size, axis=0)
        + rng.normal(size=(num_clusters * cluster_size, 24)) / 4
    )
    return rng.permutation(points).astype(np.float32).astype(float)


def test_graph_partitions_are_balanced_with_low_edge_cut():
    points = _make_clustered_vectors(8, 64)
    neighbours = build_knn_graph(points, 10)
    partition_ids = partition_graph(points, neighbours, levels=3)

    assert list(np.bincount(partition_ids)) == [64] * 8
    assert (partition_ids[neighbours] == partition_ids[:, None]).mean() > 0.9


def test_job_meets_recall_target(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    assert (
        check_and_compute_recall(
            nearest_embeddings(spark, medium_dir).collect(),
            vectors,
            range(0, len(vectors), 20),
            20,
        )
        >= 0.9
    )


def test_clustered_vectors_need_few_probes_despite_duplicates(spark):
    vectors = _make_clustered_vectors(30, 60)
    vectors[::3] = vectors[0]
    vectors_df = samples.table(spark, enumerate(vectors.tolist()), COLUMNS)
    index = PartitionIndex.build(vectors_df, sample_size=900)
    results = index.search(
        vectors_df.where("vec_id % 10 = 0"), 10, trial_queries=80, tile_rows=100
    ).collect()

    assert index.sizes.sum() == len(vectors) and index.router.partitions == 16
    assert (
        index.recall_by_probes(index.stored.where("id % 10 = 1").toArrow(), 10)[3] > 0.9
    )
    assert (
        check_and_compute_recall(results, vectors, range(0, len(vectors), 10), 10)
        >= 0.9
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (3, [2.0, -1.0]),
        (4, [-1.0, 0.0]),
    ]
    vectors_df = samples.table(
        spark,
        [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)],
        COLUMNS,
    )
    vectors_df = samples.with_conflicting_columns(vectors_df)
    empty_df = samples.table(spark, [], COLUMNS)
    index = PartitionIndex.build(vectors_df)
    single_row_df = vectors_df.where("vec_id = 1")

    assert sorted(
        index.search(vectors_df.where("vec_id NOT IN (3, 4)"), 20).collect()
    ) == [
        *[(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)],
        *[(2, 1, 3, 3.0), (2, 2, 1, 2.0), (2, 3, 4, -2.0)],
    ]
    assert (
        index.search(empty_df, 3).collect()
        == PartitionIndex.build(empty_df).search(vectors_df, 3).collect()
        == []
    )
    assert PartitionIndex.build(single_row_df).search(single_row_df, 3).collect() == []
