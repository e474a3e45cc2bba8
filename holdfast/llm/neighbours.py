"""Approximate maximum inner product search over partitions learned by a classifier.

Every vector is stored in its most probable partition. A query probes its several most probable partitions, where
the candidates are reranked exactly. The probe count is calibrated: a sample of queries is first answered by brute
force, and the search probes as many partitions as that sample needs to reach the target recall.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.arrays import sizes_to_offsets, to_list_array, to_struct_array
from holdfast.llm.frames import bounded_sample
from holdfast.llm.router import Router
from holdfast.sources.scratch import materialize, create_small_dataframe

log = logging.getLogger(__name__)

_RESULT_SCHEMA = "query_id bigint, rank int, neighbour_id bigint, score double"
_SAMPLES_PER_PARTITION = 16
_QUERY_BATCH_SIZE = 128


@dataclass(frozen=True)
class PartitionIndex:
    """A vector index: the `stored` vectors with their `id` and `part`, the partition `sizes`, and the `router`."""

    stored: DataFrame
    sizes: np.ndarray
    router: Router

    @classmethod
    def build(
        cls,
        df: DataFrame,
        key: str = "vec_id",
        vector: str = "embedding",
        sample_size: int = 16_384,
    ) -> PartitionIndex:
        """Index all rows by their integer `key`, fitting the graph and classifier on at most `sample_size` of them.

        The partition count is about sqrt(row count) / 2, capped at one per 16 sampled rows.

        Rows with a null key are dropped, as are vectors that are null, all zero, contain a null or non-finite value,
        or differ from the most common dimension. Other columns are ignored, and empty input gives an empty index.
        """
        valid_rows = _filter_valid_vectors(df, key, vector)
        dimension_counts = valid_rows.groupBy(F.size("vector").alias("length")).count()
        dimension, n_rows = dimension_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (1, 0)
        valid_rows = valid_rows.where(F.size("vector") == dimension)
        sample = (
            _to_matrix(bounded_sample(valid_rows, "id", sample_size, n_rows)["vector"])
            if n_rows
            else np.ones((1, 1))
        )
        # Deduplicate the sample: identical vectors cannot be separated and would only waste partitions.
        sample = np.unique(sample, axis=0)
        n_partitions = min(np.sqrt(n_rows) / 2, len(sample) / _SAMPLES_PER_PARTITION)
        router = Router.fit(sample, round(np.log2(max(n_partitions, 1))))
        stored = materialize(
            valid_rows.withColumn("part", _select_probe_partitions(router, 1)[0])
        )
        return cls(stored, _count_rows_per_partition(stored, router), router)

    def search(
        self,
        queries: DataFrame,
        k: int,
        key: str = "vec_id",
        vector: str = "embedding",
        target_recall: float = 0.95,
        trial_queries: int = 256,
        tile_rows: int = 8192,
    ) -> DataFrame:
        """Return `k` approximate nearest neighbours per query: `query_id`, 1-based `rank`, `neighbour_id` and `score`.

        The score is the inner product in double precision, and ties go to the smaller id. A query never matches its
        own key, and returns `k` rows whenever that many other vectors are stored. Invalid queries return no rows; see
        `build`. Duplicate rows on either side count once.

        `trial_queries` caps the sample used to measure recall. Large or frequently probed partitions are split into
        tiles of about `tile_rows` vectors and as many queries, which bounds memory per task.
        """
        valid_queries = materialize(
            _filter_valid_vectors(queries, key, vector).where(
                F.size("vector") == len(self.router.weights) - 1
            )
        )
        query_sample = bounded_sample(
            valid_queries, "id", trial_queries, valid_queries.count()
        )
        if not len(query_sample) or not self.sizes.any():
            return create_small_dataframe(queries.sparkSession, [], _RESULT_SCHEMA)
        recalls = self.recall_by_probes(query_sample, k)
        n_probes = 1 + int(np.argmax(recalls >= min(target_recall, 1)))
        log.info(
            "Probing %d of %d partitions; the trial's recall is %.3f",
            n_probes,
            len(recalls),
            recalls[n_probes - 1],
        )

        routed = materialize(
            valid_queries.withColumn(
                "parts",
                _select_probe_partitions(self.router, n_probes, self.sizes, k + 1),
            )
        )
        probes = routed.select("id", "vector", F.explode("parts").alias("part"))
        candidates = self._rerank(probes, k, tile_rows).select(
            "query_id", F.inline("nearest")
        )
        return _best(candidates, k).select("query_id", "rank", "neighbour_id", "score")

    def recall_by_probes(self, queries: pa.Table, k: int) -> np.ndarray:
        """Measure recall at 1, 2, ... probes for a few queries (`id`, `vector`), against a full brute-force scan."""
        query_ids, first_indices = np.unique(
            queries["id"].to_numpy(), return_index=True
        )
        vectors = _to_matrix(queries["vector"])[first_indices]

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                query_idx, row_idx, scores = _exact_knn(
                    query_ids,
                    vectors,
                    batch["id"].to_numpy(),
                    _to_matrix(batch["vector"]),
                    k,
                )
                columns = [
                    query_ids[query_idx],
                    batch["id"].take(row_idx),
                    scores,
                    batch["part"].take(row_idx),
                ]
                yield pa.record_batch(
                    columns, ["query_id", "neighbour_id", "score", "part"]
                )

        candidates = self.stored.mapInArrow(
            search_batches,
            "query_id bigint, neighbour_id bigint, score double, part int",
        )
        ground_truth = _best(candidates, k).toArrow()
        partition_ranks = np.argsort(self.router.ranking(vectors), axis=1)
        probe_ranks = partition_ranks[
            np.searchsorted(query_ids, ground_truth["query_id"].to_numpy()),
            ground_truth["part"].to_numpy(),
        ]
        missed = (
            len(probe_ranks)
            - np.bincount(probe_ranks, minlength=self.router.partitions).cumsum()
        )
        return 1 - missed / max(len(probe_ranks), 1)

    def _rerank(self, probes: DataFrame, k: int, tile_rows: int) -> DataFrame:
        """Return one row per query and tile, with that tile's top `k` neighbours in `nearest`."""

        def rerank_tile(query_tile: pa.Table, stored_tile: pa.Table) -> pa.Table:
            query_ids = query_tile["id"].to_numpy()
            ids = stored_tile["id"].to_numpy()
            query_idx, row_idx, scores = _exact_knn(
                query_ids,
                _to_matrix(query_tile["vector"]),
                ids,
                _to_matrix(stored_tile["vector"]),
                k,
            )
            nearest = to_list_array(
                np.bincount(query_idx, minlength=len(query_tile)),
                to_struct_array(neighbour_id=ids[row_idx], score=scores),
            )
            return pa.table({"query_id": query_ids, "nearest": nearest})

        def assign_tiles(
            df: DataFrame, hashed_col: str, replicated_col: str
        ) -> DataFrame:
            salted = df.withColumn(
                hashed_col, F.pmod(F.hash("id"), block_counts[hashed_col])
            )
            return salted.withColumn(
                replicated_col,
                F.explode(F.sequence(F.lit(0), block_counts[replicated_col] - 1)),
            )

        row_counts = {
            "row_block": self.sizes,
            "query_block": _count_rows_per_partition(probes, self.router),
        }
        block_counts = {
            name: F.lit((counts // tile_rows + 1).astype(np.int32))[F.col("part")]
            for name, counts in row_counts.items()
        }
        query_tiles = assign_tiles(probes, "query_block", "row_block").groupBy(
            "part", *block_counts
        )
        stored_tiles = assign_tiles(self.stored, "row_block", "query_block").groupBy(
            "part", *block_counts
        )
        schema = "query_id bigint, nearest array<struct<neighbour_id: bigint, score: double>>"
        return query_tiles.cogroup(stored_tiles).applyInArrow(rerank_tile, schema)


def _filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    vectors = df.select(
        F.col(key).cast("bigint").alias("id"), F.col(vector).alias("vector")
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    return vectors.where(
        F.isnotnull("id") & is_finite & F.exists("vector", lambda value: value != 0)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return (
        combined.flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(combined), -1 if len(combined) else 0)
    )


def _select_probe_partitions(
    router: Router, n_probes: int, sizes: np.ndarray | None = None, min_rows: int = 0
) -> Column:
    """Select each vector's top `n_probes` partitions, adding more until their `sizes` total at least `min_rows`."""

    def select_partitions(vectors: pa.Array) -> pa.Array:
        ranking = router.ranking(_to_matrix(vectors))
        required_probes = (
            1 + (sizes[ranking].cumsum(1) < min_rows).sum(1)
            if min_rows
            else np.ones(len(ranking))
        )
        is_selected = (
            np.arange(router.partitions)
            < np.maximum(required_probes, n_probes)[:, None]
        )
        return to_list_array(is_selected.sum(1), ranking[is_selected])

    return F.arrow_udf(select_partitions, "array<int>")("vector")


def _count_rows_per_partition(df: DataFrame, router: Router) -> np.ndarray:
    counts = df.groupBy("part").count().toArrow()
    return np.bincount(
        counts["part"].to_numpy(), counts["count"].to_numpy(), router.partitions
    ).astype(np.int64)


def _best(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top `k` candidates per query. Spark applies the limit within each task before the shuffle."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "neighbour_id")
    )
    return (
        candidates.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .dropDuplicates(["query_id", "rank"])
    )


def _exact_knn(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the exact `k` nearest neighbours of each query as query indices, row indices and scores.

    A matrix product selects the candidates. Its rounding depends on a row's position in the matrix, so scores are
    then recomputed by summing in component order, which makes identical vectors tie exactly in every task.
    """
    results = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    candidate_rows = _deduplicate_candidates(ids, vectors, k)
    ids = ids[candidate_rows]
    components = np.ascontiguousarray(vectors[candidate_rows].T)
    for start in range(
        0, len(queries) if len(candidate_rows) else 0, _QUERY_BATCH_SIZE
    ):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        is_not_self = query_ids[batch, None] != ids
        approx_scores = np.where(is_not_self, queries[batch] @ components, -np.inf)
        kth_score = np.partition(approx_scores, -min(k, len(candidate_rows)), axis=1)[
            :, -min(k, len(candidate_rows))
        ]
        tolerance = 1e-11 * np.abs(queries[batch]).sum(1) * np.abs(components).max()
        query_idx, row_idx = np.nonzero(
            is_not_self & (approx_scores >= (kth_score - tolerance)[:, None])
        )
        scores = sum(
            query_values[query_idx] * row_values[row_idx]
            for query_values, row_values in zip(queries[batch].T, components)
        )
        order = np.lexsort([ids[row_idx], -scores, query_idx])
        order = order[
            np.arange(len(order)) - sizes_to_offsets(np.bincount(query_idx))[query_idx]
            < k
        ]
        results.append(
            (start + query_idx[order], candidate_rows[row_idx[order]], scores[order])
        )
    return tuple(np.concatenate(column) for column in zip(*results))


def _deduplicate_candidates(ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Return one row index per id, keeping the `k` + 1 smallest ids per distinct vector; the rest cannot win a tie."""
    rows_by_vector: dict[bytes, list[int]] = {}
    for row in np.unique(ids, return_index=True)[1].tolist():
        rows_by_vector.setdefault(vectors[row].tobytes(), []).append(row)
    return np.array(
        [row for rows in rows_by_vector.values() for row in rows[: k + 1]], int
    )
