"""Test SimHash fingerprints, tree search and connected components against brute-force implementations."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from holdfast.llm import components
from holdfast.llm.components import connected_components
from holdfast.llm.queries import near_duplicate_components
from holdfast.llm.simhash import drop_near_duplicates, near_duplicate_groups
from holdfast.llm.vantage import (
    ShardTree,
    find_pairs_within_radius,
    build_hamming_edges,
)
from tests.llm import samples


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict[int, int]:
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            groups[src] |= groups[dst]
            groups |= dict.fromkeys(groups[dst], groups[src])
    return {node: min(group) for node, group in groups.items()}


def _make_clustered_fingerprints(num_clusters: int = 60) -> np.ndarray:
    """Generate fingerprints from random walks that flip one to three bits per step, plus one dense cluster."""
    rng, fingerprints = random.Random(2), set()
    for _ in range(num_clusters):
        value = rng.getrandbits(64)
        fingerprints |= {
            value := value ^ sum(1 << bit for bit in rng.sample(range(64), n % 3 + 1))
            for n in range(30)
        }
    fingerprints |= {
        value ^ sum(1 << bit for bit in rng.sample(range(16), 4)) for _ in range(500)
    }
    return np.array(rng.sample(sorted(fingerprints), len(fingerprints)), np.uint64)


def _brute_force_close_pairs(
    fingerprints: np.ndarray, radius: int
) -> set[tuple[int, int]]:
    return set(
        zip(
            *np.nonzero(
                np.triu(
                    np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius, 1
                )
            )
        )
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 9])
def test_pruning_and_sharding_preserve_all_close_pairs(radius):
    fingerprints = _make_clustered_fingerprints()
    shards_by_row = {}
    for rows, shard_ids in ShardTree(fingerprints[:700], radius, 20, 1.0).route(
        fingerprints
    ):
        for row, shard_id in zip(rows, shard_ids):
            shards_by_row.setdefault(row, set()).add(shard_id)

    expected = _brute_force_close_pairs(fingerprints, radius)
    assert {
        pair
        for batch in find_pairs_within_radius(fingerprints, radius)
        for pair in zip(*batch)
    } == expected
    assert all(shards_by_row[left] & shards_by_row[right] for left, right in expected)
    assert radius > 3 or len(set.union(*shards_by_row.values())) == 20


def test_hamming_edges_preserve_components_with_fewer_edges_than_pairs(spark):
    fingerprints = _make_clustered_fingerprints()
    df = samples.table(
        spark,
        enumerate(fingerprints.view(np.int64).tolist()),
        "id bigint, fingerprint bigint",
    )
    edges = build_hamming_edges(df, 2, shard_size=600, tree_sample=500).collect()
    pairs = _brute_force_close_pairs(fingerprints, 2)

    assert reference_connected_components(
        range(len(fingerprints)), edges
    ) == reference_connected_components(range(len(fingerprints)), pairs)
    assert len(edges) < len(pairs)


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(3).sample(range(100), 24)
    edges = [
        *zip(chain, chain[1:]),
        *[(500, leaf) for leaf in range(200, 260)],
        (900, 900),
        (500, 200),
    ]
    actual = connected_components(
        samples.table(spark, [*edges, (None, 900)], "one bigint, other bigint")
    ).collect()

    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_salted_join_spreads_hub_edges_across_partitions(at_scale, monkeypatch):
    original_join = components.salted_join
    max_partition_fractions = []

    def join_and_record_skew(*args):
        sizes = [
            row["count"]
            for row in original_join(*args)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
        max_partition_fractions.append(max(sizes) / sum(sizes))
        return original_join(*args)

    monkeypatch.setattr(components, "salted_join", join_and_record_skew)
    actual = connected_components(
        at_scale.range(2000, numPartitions=4).withColumn("hub", F.lit(1000))
    ).collect()

    assert sorted(actual) == [(node, 0) for node in range(1, 2000)]
    assert max_partition_fractions and max(max_partition_fractions) < 0.8


def test_near_duplicate_components_match_brute_force(spark, small_dir):
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    fingerprints = {doc["doc_id"]: reference_fingerprint(doc["text"]) for doc in docs}
    edges = [
        (src, dst)
        for src, dst in combinations(fingerprints, 2)
        if (fingerprints[src] ^ fingerprints[dst]).bit_count() <= 2
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in reference_connected_components(fingerprints, edges).items()
    ]
    assert edges and sorted(
        near_duplicate_components(spark, small_dir).collect()
    ) == sorted(expected)


def test_drops_near_duplicates_and_keeps_distinct_documents(spark):
    original, unrelated = (
        samples.generate_text(random.Random(seed), 5000) for seed in (4, 5)
    )
    docs = samples.make_documents(
        spark,
        [unrelated, original, original.upper(), original.replace(" ", "\n") + " end"],
    )
    assert sorted(row.doc_id for row in drop_near_duplicates(docs).collect()) == [0, 1]


def test_deduplication_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    groups = near_duplicate_groups(odd_docs).collect()
    deduplicated_df = drop_near_duplicates(odd_docs)

    assert len(groups) == len(samples.make_edge_case_rows())
    assert {doc_id: fingerprint % 2**64 for doc_id, fingerprint, _ in groups} == {
        doc_id: reference_fingerprint(text)
        for doc_id, text, *_ in samples.make_edge_case_rows()
    }
    assert {doc_id: root for doc_id, _, root in groups if doc_id != root} == {
        2: 1,
        3: 1,
        7: 6,
    }
    assert deduplicated_df.columns == odd_docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        -10,
        1,
        4,
        5,
        6,
        8,
        9,
    ]
    assert drop_near_duplicates(no_docs).collect() == []
