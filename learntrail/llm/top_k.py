"""Exact maximum inner product search using a pivot-distance index (iDistance; Jagadish et al., 2005).

Each vector is keyed by its nearest pivot and its distance to that pivot. An extra coordinate first maps all vectors
onto a sphere, where a larger inner product means a smaller distance. A query at distance ``d`` from a pivot is then at
least ``|d - r|`` from a vector at distance ``r``, which bounds the scores in an annulus without scanning it.

Each pivot's vectors are stored in shards of bounded size. A query first probes one shard of its nearest pivot. The k-th
best score in that shard is the threshold used to prune the remaining shards and the annuli within them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learntrail.functions.numeric import coalesce_zero
from learntrail.llm.tasks import BroadcastModel, mix64
from learntrail.operators.batches import (
    run_start_mask,
    ragged_indices,
    to_ragged,
    to_vector,
)
from learntrail.operators.joins import attach
from learntrail.session import materialize

SHARD_ROWS = 32_768
QUERY_BLOCK_ROWS = 2048
ANNULUS_ROWS = 256
ROWS_PER_PIVOT = 2048
MAX_PIVOTS = 512
SAMPLE_ROWS_PER_PIVOT = 32
_KMEANS_ITERATIONS = 5
# Bounds are widened by this tolerance, relative to the norms involved. It far exceeds any rounding error.
_BOUND_TOLERANCE = 1e-6
_NO_SCORE_THRESHOLD = -(2**63)
_PROBES_SCHEMA = "query_id long, vector array<long>, floor long, pivot long, shard long"
_HITS_SCHEMA = "query_id long, vec_id long, score long"


def quantize(embedding: Column | str, scale: int) -> Column:
    """Quantize each component as ``floor(scale * x)``. Null vectors and null or non-finite components yield null."""
    values = F.transform(embedding, lambda x: x.cast("double"))
    is_finite = F.forall(values, lambda x: F.abs(x) < math.inf)
    return F.when(is_finite, F.transform(values, lambda x: F.floor(x * scale)))


def _squared_norm() -> Column:
    return F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Drop invalid rows and deduplicate by id, keeping the lexicographically smallest vector."""
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    rows = rows.filter(F.col("vec_id").isNotNull() & (_squared_norm() < 2.0**62))
    return rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _to_matrix(rows: pa.RecordBatch | pa.Table, width: int) -> np.ndarray:
    """Convert the vectors to a matrix, truncating or zero-padding each to ``width`` components."""
    values, lengths = to_ragged(rows, "vector")
    row_idx, col_idx = ragged_indices(lengths)
    in_bounds = col_idx < width
    matrix = np.zeros((len(lengths), width), np.int64)
    matrix[row_idx[in_bounds], col_idx[in_bounds]] = values[in_bounds]
    return matrix


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared = (points**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * points @ pivots.T
    return np.sqrt(np.maximum(squared, 0))


@dataclass(frozen=True)
class SphericalSpace:
    """Index space that maps vectors with ``width`` components and a norm of at most ``radius`` onto a sphere."""

    width: int
    radius: float

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        vectors = vectors.astype(float)
        return np.c_[
            vectors, np.sqrt(np.maximum(self.radius**2 - (vectors**2).sum(1), 0))
        ]

    def lift_queries(self, queries: np.ndarray) -> np.ndarray:
        return np.c_[queries.astype(float), np.zeros(len(queries))]

    def best_scores(
        self,
        queries: np.ndarray,
        distance: np.ndarray,
        inner: np.ndarray,
        outer: np.ndarray,
    ) -> np.ndarray:
        """Return an upper bound on the score per lifted query and annulus, given the query-to-pivot ``distance``."""
        squared = (queries**2).sum(1)[:, None] + self.radius**2
        gap = np.maximum(
            np.maximum(inner - distance, distance - outer)
            - _BOUND_TOLERANCE * np.sqrt(squared),
            0,
        )
        return (squared * (1 + _BOUND_TOLERANCE) - gap**2) / 2


def _fit_pivots(points: np.ndarray, n_pivots: int) -> np.ndarray:
    pivots = points[:n_pivots].copy() if len(points) else np.zeros((1, points.shape[1]))
    for _ in range(_KMEANS_ITERATIONS):
        nearest = _pairwise_distances(points, pivots).argmin(1)
        sums = np.zeros_like(pivots)
        sizes = np.bincount(nearest, minlength=len(pivots))[:, None]
        np.add.at(sums, nearest, points)
        np.divide(sums, sizes, out=pivots, where=sizes > 0)
    return pivots


@dataclass(frozen=True)
class PivotDirectory:
    """Per-pivot metadata: coordinates, number of ``shards``, and min (``inner``) and max (``outer``) vector distance."""

    sphere: SphericalSpace
    pivots: np.ndarray
    shards: np.ndarray
    inner: np.ndarray
    outer: np.ndarray

    def visits(
        self, queries: pa.RecordBatch, at_home: bool
    ) -> Iterator[pa.RecordBatch]:
        """Route each query to the shards it must probe.

        With ``at_home``, this is its primary shard: one shard of its nearest pivot. Otherwise it is every other shard
        whose upper bound meets the query's score threshold, ``floor``.
        """
        points = self.sphere.lift_queries(_to_matrix(queries, self.sphere.width))
        distance = _pairwise_distances(points, self.pivots)
        nearest_pivot = np.where(self.shards > 0, distance, np.inf).argmin(1)
        primary_shard = (
            mix64(to_vector(queries, "query_id").view(np.uint64)) >> 1
        ).view(np.int64)
        primary_shard %= np.maximum(self.shards[nearest_pivot], 1)
        is_candidate = (
            self.sphere.best_scores(points, distance, self.inner, self.outer)
            >= to_vector(queries, "floor")[:, None]
        )
        for pivot, shard in zip(*ragged_indices(self.shards)):
            is_primary = (nearest_pivot == pivot) & (primary_shard == shard)
            if len(
                routed := queries.filter(
                    is_primary if at_home else is_candidate[:, pivot] & ~is_primary
                )
            ):
                key_columns = [
                    pa.repeat(pa.scalar(key, pa.int64()), len(routed))
                    for key in (pivot, shard)
                ]
                yield routed.append_column("pivot", key_columns[0]).append_column(
                    "shard", key_columns[1]
                )

    def search_shard(
        self, queries: pa.Table, shard: pa.Table, k: int, skip_self: bool
    ) -> pa.Table:
        """Return each query's top ``k`` hits in a shard.

        Annuli are scanned in descending order of upper bound, stopping once none can meet the score threshold.
        """
        if not (len(queries) and len(shard)):
            return pa.table(
                {
                    name: pa.array([], pa.int64())
                    for name in ("query_id", "vec_id", "score")
                }
            )
        shard = shard.sort_by("distance")
        radii = to_vector(shard, "distance")
        vec_ids = to_vector(shard, "vec_id")
        query_ids = to_vector(queries, "query_id")
        query_matrix = _to_matrix(queries, self.sphere.width)
        shard_matrix = _to_matrix(shard, self.sphere.width)
        points = self.sphere.lift_queries(query_matrix)
        if np.sqrt((points**2).sum(1).max()) * self.sphere.radius < 2**52:
            query_matrix = query_matrix.astype(float)
            shard_matrix = shard_matrix.astype(float)
        starts = np.arange(0, len(shard), ANNULUS_ROWS)
        distance = _pairwise_distances(points, self.pivots[[shard["pivot"][0].as_py()]])
        bounds = self.sphere.best_scores(
            points, distance, radii[starts], np.maximum.reduceat(radii, starts)
        )

        thresholds = to_vector(queries, "floor").copy()
        top_scores = np.full((len(queries), k), _NO_SCORE_THRESHOLD)
        hits = np.zeros((3, 0), np.int64)
        for annuli in np.argsort(-bounds, axis=1, kind="stable").T:
            is_active = bounds[np.arange(len(queries)), annuli] >= thresholds
            if not is_active.any():
                break
            candidates = [hits]
            for annulus in np.unique(annuli[is_active]):
                query_idx = np.flatnonzero(is_active & (annuli == annulus))
                annulus_rows = slice(starts[annulus], starts[annulus] + ANNULUS_ROWS)
                scores = (
                    query_matrix[query_idx] @ shard_matrix[annulus_rows].T
                ).astype(np.int64)
                if skip_self:
                    scores[query_ids[query_idx, None] == vec_ids[annulus_rows]] = (
                        _NO_SCORE_THRESHOLD
                    )
                top_scores[query_idx] = np.partition(
                    np.hstack([top_scores[query_idx], scores]), -k, axis=1
                )[:, -k:]
                thresholds[query_idx] = np.maximum(
                    thresholds[query_idx], top_scores[query_idx, 0]
                )
                row, column = np.nonzero(
                    (scores >= thresholds[query_idx, None])
                    & (scores > _NO_SCORE_THRESHOLD)
                )
                candidates.append(
                    np.array(
                        [
                            query_idx[row],
                            vec_ids[annulus_rows][column],
                            scores[row, column],
                        ]
                    )
                )
            hits = _top_k_per_query(np.hstack(candidates), k)
        return pa.table(
            {"query_id": query_ids[hits[0]], "vec_id": hits[1], "score": hits[2]}
        )


def _top_k_per_query(hits: np.ndarray, k: int) -> np.ndarray:
    """Keep the top ``k`` hits per query. Each column of ``hits`` is a (query index, vector id, score) triple."""
    hits = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
    sizes = np.diff(np.flatnonzero(run_start_mask(hits[0])), append=hits.shape[1])
    return hits[:, ragged_indices(sizes)[1] < k]


class PivotIndex:
    """An index over a DataFrame with columns ``vec_id`` and ``vector`` (an integer array).

    Pivots are fitted by k-means on at most ``MAX_PIVOTS * SAMPLE_ROWS_PER_PIVOT`` rows; they affect only performance.
    Indexed rows and queries are dropped if the id, the vector or any component is null, or if the norm is large enough
    (2 ** 31) for scores to overflow. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the
    lexicographically smallest vector.
    """

    def __init__(
        self,
        vectors: DataFrame,
        rows_per_pivot: int = ROWS_PER_PIVOT,
        shard_rows: int = SHARD_ROWS,
    ):
        rows = materialize(_deduplicate_vectors(vectors))
        stats = rows.agg(
            F.count("*"),
            coalesce_zero(F.max(F.size("vector"))),
            coalesce_zero(F.max(_squared_norm())),
        ).first()
        sphere = SphericalSpace(stats[1], math.sqrt(stats[2]))
        n_pivots = min(max(stats[0] // rows_per_pivot, 1), MAX_PIVOTS)
        sample_size = n_pivots * SAMPLE_ROWS_PER_PIVOT
        sample_key = F.pmod(F.xxhash64("vec_id"), max(stats[0], 1))
        sample = (
            rows.filter(sample_key < 2 * sample_size)
            .orderBy(sample_key, "vec_id")
            .limit(sample_size)
            .toArrow()
        )
        pivots = _fit_pivots(sphere.lift(_to_matrix(sample, sphere.width)), n_pivots)

        def assign_pivots(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                distance = _pairwise_distances(
                    sphere.lift(_to_matrix(batch, sphere.width)), pivots
                )
                assigned = batch.append_column("pivot", pa.array(distance.argmin(1)))
                yield assigned.append_column("distance", pa.array(distance.min(1)))

        assigned = materialize(
            rows.mapInArrow(
                assign_pivots,
                "vec_id long, vector array<long>, pivot long, distance double",
            )
        )
        shards = np.zeros(len(pivots), np.int64)
        inner = np.zeros(len(pivots))
        outer = np.zeros(len(pivots))
        pivot_stats = assigned.groupBy("pivot").agg(
            F.count("*"), F.min("distance"), F.max("distance")
        )
        for pivot, size, min_distance, max_distance in pivot_stats.collect():
            shards[pivot], inner[pivot], outer[pivot] = (
                math.ceil(size / shard_rows),
                min_distance,
                max_distance,
            )
        self.directory = PivotDirectory(sphere, pivots, shards, inner, outer)
        self.rows = assigned.withColumn(
            "shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)[F.col("pivot")])
        )

    def search(self, queries: DataFrame, k: int, skip_self: bool = False) -> DataFrame:
        """Return up to ``k`` indexed vectors with the largest inner product for each query.

        ``queries`` has ``vec_id`` and ``vector``; ``skip_self`` excludes the row with the query's own id. The result
        has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties are broken by ascending id.
        """
        if k < 1:
            raise ValueError("k must be positive")
        unique_queries = materialize(
            _deduplicate_vectors(queries).withColumnRenamed("vec_id", "query_id")
        )
        n_blocks = max(math.ceil(unique_queries.count() / QUERY_BLOCK_ROWS), 1)
        broadcast_directory = BroadcastModel(queries.sparkSession, self.directory)

        def probe_shards(queries_with_threshold: DataFrame, at_home: bool) -> DataFrame:
            def route_queries(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    yield from broadcast_directory.load().visits(batch, at_home)

            def search_group(shard_queries: pa.Table, shard: pa.Table) -> pa.Table:
                return broadcast_directory.load().search_shard(
                    shard_queries, shard, k, skip_self
                )

            group_keys = ("pivot", "shard", "block")
            block = F.pmod(F.xxhash64("query_id"), n_blocks)
            probes = materialize(
                queries_with_threshold.mapInArrow(
                    route_queries, _PROBES_SCHEMA
                ).withColumn("block", block)
            )
            probed_rows = attach(
                self.rows,
                probes.select(*group_keys).distinct(),
                group_keys[:2],
                "inner",
                "vec_id",
            )
            cogrouped = probes.groupBy(*group_keys).cogroup(
                probed_rows.toDF(*probed_rows.columns).groupBy(*group_keys)
            )
            return cogrouped.applyInArrow(search_group, _HITS_SCHEMA)

        primary_hits = materialize(
            probe_shards(
                unique_queries.withColumn("floor", F.lit(_NO_SCORE_THRESHOLD)),
                at_home=True,
            )
        )
        thresholds = primary_hits.groupBy("query_id").agg(
            F.when(F.count("*") == k, F.min("score")).alias("floor")
        )
        other_hits = probe_shards(
            unique_queries.join(thresholds, "query_id", "left").fillna(
                {"floor": _NO_SCORE_THRESHOLD}
            ),
            at_home=False,
        )
        rank = (
            F.row_number()
            .over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
            .alias("rank")
        )
        return (
            primary_hits.union(other_hits)
            .select("query_id", rank, "vec_id", "score")
            .filter(F.col("rank") <= k)
        )
