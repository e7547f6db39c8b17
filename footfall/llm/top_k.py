"""Exact top-k inner product search using distributed histogram selection.

Queries are processed in blocks of bounded size, and the vector table is scanned but never shuffled.
Each pass scores every row and builds a per-query histogram over the range known to contain the k-th
largest score. Spark sums the counts, and the range is narrowed to one bin. Once each range is a
single value, a final pass keeps the scores at or above it and breaks ties by id.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.arguments import require_integer
from footfall.llm.columns import column
from footfall.llm.texts import iter_batch_ranges, lengths_to_offsets, run_start_mask
from footfall.plans.bounded import create_local_df
from footfall.plans.ranking import top_per_group, with_row_number
from footfall.plans.scratch import materialize_with_metrics, new_scratch_path

# Each pass splits a range into 2 ** BIN_BITS bins.
BIN_BITS = 12
# Per-block limits on the queries, and their total components, collected to the driver and sent to tasks.
BLOCK_QUERIES = 8192
BLOCK_VALUES = 1 << 21
# Number of scores a task holds in memory at a time.
_MAX_BATCH_SCORES = 1 << 20
_INT64_INFO = np.iinfo(np.int64)
_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"


def quantize(
    vectors: DataFrame,
    scale: float,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding"
) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` quantized as ``floor(scale * x)``, clamped to the int64 range.

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    vector = column(vector_column).cast("array<double>")
    return vectors.filter(F.forall(vector, lambda x: F.abs(x) < float("inf"))).select(
        column(id_column).cast("long").alias("vec_id"),
        F.transform(vector, lambda x: F.floor(x * scale)).alias("vector"),
    )


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Return each query's top ``k`` rows by inner product as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``, as produced by :func:`quantize`; other columns
    are ignored. Ranks start at 1 and ties go to the smaller id. If a query has fewer than ``k`` candidates,
    all of them are returned.

    Rows with a null id, vector or component are dropped. Self-matches (rows with the query's id) are excluded.
    Duplicate rows count as separate candidates; queries are deduplicated by id, keeping the lexicographically
    smallest vector. Shorter vectors are zero-padded, and scores are clamped to the int64 range. If either
    input is empty, the result is empty.
    """
    require_integer("k", k, 1)
    spark = vectors.sparkSession
    vectors = _filter_valid_vectors(vectors)
    unique_queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    unique_queries, (n_queries, dim) = materialize_with_metrics(
        unique_queries, "count(*)", "max(size(vector))"
    )
    max_norm = vectors.agg(
        F.expr("sqrt(max(aggregate(vector, 0D, (sum, x) -> sum + double(x) * x)))")
    ).first()[0]
    if not n_queries or max_norm is None:
        return create_local_df(spark, [], _RESULT_SCHEMA)

    unique_queries = with_row_number(unique_queries, ["vec_id"], "place")
    output_path = new_scratch_path(spark, "top-k")
    block_size = max(1, min(BLOCK_QUERIES, BLOCK_VALUES // max(dim, k)))
    for start in range(0, n_queries, block_size):
        block = _QueryBlock(
            unique_queries.filter(
                F.col("place").between(start, start + block_size - 1)
            ).toArrow(),
            max_norm,
            k,
        )
        while block.bits.any():
            block.narrow(
                _select_kth_score_bins(
                    vectors.mapInArrow(
                        block.histograms, "query int, bin bigint, n bigint"
                    ),
                    k,
                )
            )
        candidates = vectors.mapInArrow(
            block.finalists, "query_id bigint, vec_id bigint, score bigint"
        )
        ranked = top_per_group(
            candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank", start=1
        )
        ranked.selectExpr(
            "query_id", "int(rank) AS rank", "vec_id", "score"
        ).write.mode("append").parquet(output_path)
    return spark.read.schema(_RESULT_SCHEMA).parquet(output_path)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    return typed.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def _select_kth_score_bins(counts: DataFrame, k: int) -> pa.Table:
    """Return the bin containing each query's k-th largest score, or its lowest bin if it has fewer than k scores."""
    bins = counts.groupBy("query", "bin").agg(F.sum("n").alias("n"))
    count_above = F.sum("n").over(
        Window.partitionBy("query").orderBy(F.desc("bin"))
    ) - F.col("n")
    top_k_bins = bins.withColumn("above", count_above).filter(F.col("above") < k)
    return top_k_bins.groupBy("query").agg(F.min("bin").alias("bin")).toArrow()


class _QueryBlock:
    """A block of queries, each with a range ``[low, low + 2 ** bits)`` that contains its k-th largest score."""

    def __init__(self, queries: pa.Table, max_norm: float, k: int):
        list_array = queries["vector"].combine_chunks()
        self.ids, self.k = queries["vec_id"].to_numpy(), k
        self.vectors = _lists_to_matrix(
            list_array, pc.max(pc.list_value_length(list_array)).as_py()
        )
        bounds = [
            int(norm * max_norm * (1 + 1e-9)) + 1
            for norm in np.linalg.norm(self.vectors, axis=1)
        ]
        self.low = np.array(
            [max(-bound, _INT64_INFO.min) for bound in bounds], np.int64
        )
        self.bits = np.array([min((2 * bound).bit_length(), 64) for bound in bounds])

    def _bin_bits(self) -> np.ndarray:
        return np.maximum(self.bits - BIN_BITS, 0)

    def narrow(self, selected_bins: pa.Table) -> None:
        query_indices, self.bits = selected_bins["query"].to_numpy(), self._bin_bits()
        self.low[query_indices] += (
            selected_bins["bin"].to_numpy() << self.bits[query_indices]
        )

    def _in_reach(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Score all rows in slices and yield the query indices, vector ids and scores of the top-k candidates."""
        dim = self.vectors.shape[1]
        for batch in batches:
            for start, stop in iter_batch_ranges(
                np.arange(batch.num_rows + 1) * max(len(self.ids), dim),
                _MAX_BATCH_SCORES,
            ):
                ids = batch["vec_id"][start:stop].to_numpy()
                scores = _inner_products(
                    self.vectors, _lists_to_matrix(batch["vector"][start:stop], dim)
                )
                is_self_match = self.ids[:, None] == ids
                thresholds = self.low
                scores[is_self_match] = _INT64_INFO.min
                if len(ids) > self.k:
                    thresholds = np.maximum(
                        thresholds, np.partition(scores, -self.k, axis=1)[:, -self.k]
                    )
                query_indices, row_indices = np.nonzero(
                    (scores >= thresholds[:, None]) & ~is_self_match
                )
                yield query_indices, ids[row_indices], scores[
                    query_indices, row_indices
                ]

    def histograms(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a partition's counts per query and bin. Scores above the range go into one overflow bin.

        Bins below the partition's local k-th score cannot contain the global k-th score and are omitted.
        """
        shifts = self._bin_bits().astype(np.uint64)
        n_bins = (1 << BIN_BITS) + 1
        bin_keys = np.empty(0, np.int64)
        counts = np.empty(0, np.int64)
        for query_indices, _, scores in self._in_reach(batches):
            bins = np.minimum(
                (scores - self.low[query_indices]).view(np.uint64)
                >> shifts[query_indices],
                n_bins - 1,
            )
            new_bin_keys = query_indices * n_bins + (n_bins - 1 - bins.astype(np.int64))
            bin_keys, codes = np.unique(
                np.concatenate([bin_keys, new_bin_keys]), return_inverse=True
            )
            counts = np.bincount(
                codes, np.concatenate([counts, np.ones(len(bins))])
            ).astype(np.int64)
            in_top_k = _exclusive_cumsum_by_query(bin_keys // n_bins, counts) < self.k
            bin_keys = bin_keys[in_top_k]
            counts = counts[in_top_k]
        columns = {
            "query": (bin_keys // n_bins).astype(np.int32),
            "bin": n_bins - 1 - bin_keys % n_bins,
            "n": counts,
        }
        yield pa.record_batch(columns)

    def finalists(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield up to k rows per query and slice at or above the k-th score, breaking ties by smallest id."""
        for query_indices, ids, scores in self._in_reach(batches):
            order = np.lexsort([ids, ~scores, query_indices])
            top_k = order[
                _exclusive_cumsum_by_query(query_indices[order], np.ones_like(order))
                < self.k
            ]
            yield pa.record_batch(
                {
                    "query_id": self.ids[query_indices[top_k]],
                    "vec_id": ids[top_k],
                    "score": scores[top_k],
                }
            )


def _exclusive_cumsum_by_query(
    query_indices: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    prefix_sums = lengths_to_offsets(counts)[:-1]
    return prefix_sums - np.maximum.accumulate(
        prefix_sums * run_start_mask(query_indices)
    )


def _lists_to_matrix(list_array: pa.Array, dim: int) -> np.ndarray:
    list_array, matrix = pc.list_slice(list_array, 0, dim), np.zeros(
        (len(list_array), dim), np.int64
    )
    matrix[np.arange(dim) < pc.list_value_length(list_array).to_numpy()[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return matrix


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, clamped to the int64 range.

    Uses float64 where the norms guarantee that every partial sum is exact, and Python integers otherwise.
    """
    compute_norms = partial(np.linalg.norm, axis=1)
    scores = np.clip(
        queries.astype(float) @ vectors.astype(float).T, -(2.0**53), 2.0**53
    ).astype(np.int64)
    query_norms = compute_norms(queries)
    vector_norms = compute_norms(vectors)
    for i in np.flatnonzero(query_norms * vector_norms.max() >= 2.0**52):
        needs_exact = query_norms[i] * vector_norms >= 2.0**52
        scores[i, needs_exact] = np.clip(
            vectors[needs_exact].astype(object) @ queries[i].astype(object),
            _INT64_INFO.min,
            _INT64_INFO.max,
        )
    return scores
