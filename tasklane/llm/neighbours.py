"""Find approximate nearest neighbours by multi-index hashing.

Rows and queries are hash-partitioned by id into bounded blocks, so identical vectors do not cause
skew. Each task indexes the binary codes of one row block, retrieves all codes within a Hamming
radius of each query in one query block, and reranks the candidates by exact distance.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from tasklane.llm.arrays import distinct, flatten_list_array
from tasklane.llm.binary_codes import (
    SUBSTRING_BITS,
    BinaryQuantizer,
    MultiIndex,
    euclidean_distances,
)
from tasklane.llm.frames import is_bottom_k_candidate

# Approximate maximum number of vectors per block; high-dimensional vectors get smaller blocks.
BLOCK_ROWS = 2**15
BLOCK_COMPONENTS = 2**22
MIN_ROW_BLOCKS = 8

_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.98,
    n_substrings: int = 8,
    max_sample: int = 5_000,
) -> DataFrame:
    """Return each query's approximate `k` nearest rows: `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. The score is the exact
    Euclidean distance in double precision. Ranks start at 1, with ties broken by ascending id. A
    query never matches its own id, and matches all other rows if there are at most `k`.

    Every row is indexed. The binary codes (16 bits per substring) and the radius needed to reach
    `recall` are fitted on at most `max_sample` rows sampled by hash. The radius is expanded for
    queries with too few candidates.

    Rows are excluded if the id or vector is null, or if the vector is zero, has a null or
    non-finite component, or does not have the most common dimension. Matches are deduplicated by
    id, keeping the minimum distance.
    """
    if k < 1 or not 0 < recall <= 1 or n_substrings < 1 or max_sample < 1:
        raise ValueError("Counts must be positive, and recall above 0 and at most 1")
    embeddings, queries = _filter_valid_embeddings(
        embeddings
    ), _filter_valid_embeddings(queries)
    dim_counts = embeddings.groupBy(array_size("embedding").alias("length")).count()
    dim, n_rows = dim_counts.orderBy(desc("count"), "length").first() or (1, 0)
    embeddings, queries = (
        df.filter(array_size("embedding") == dim) for df in (embeddings, queries)
    )
    sample_hash = xxhash64("vec_id", "embedding")
    sample_candidates = embeddings.filter(
        is_bottom_k_candidate(sample_hash, max_sample, n_rows)
    )
    sample_table = sample_candidates.orderBy(sample_hash).limit(max_sample).toArrow()
    sample = (
        _to_embedding_matrix(sample_table) if len(sample_table) else np.zeros((1, dim))
    )
    quantizer = BinaryQuantizer.fit(sample, n_substrings)
    search = _BlockSearch(quantizer, quantizer.radius_for(sample, k, recall), k)

    def search_block_pair(row_block: pa.Table, query_block: pa.Table) -> pa.Table:
        return search.run(row_block, query_block)

    block_size = min(BLOCK_ROWS, math.ceil(BLOCK_COMPONENTS / dim))
    grid = {
        "row_block": max(n_rows // block_size + 1, MIN_ROW_BLOCKS),
        "query_block": queries.count() // block_size + 1,
    }
    rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        _replicate_across_grid(embeddings, grid, "row_block")
        .groupBy(*grid)
        .cogroup(_replicate_across_grid(queries, grid, "query_block").groupBy(*grid))
        .applyInArrow(search_block_pair, "query_id long, vec_id long, score double")
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


@dataclass(frozen=True)
class _BlockSearch:
    coder: BinaryQuantizer
    radius: int
    k: int

    def run(self, block: pa.Table, queries: pa.Table) -> pa.Table:
        """Return each query's approximate `k` nearest neighbours within the block."""
        if len(block) == 0 or len(queries) == 0:
            return _NEIGHBOUR_SCHEMA.empty_table()
        ids = block["vec_id"].to_numpy()
        vectors = _to_embedding_matrix(block)
        query_ids = queries["vec_id"].to_numpy()
        query_vectors = _to_embedding_matrix(queries)
        index = MultiIndex(self.coder.encode(vectors))
        results = []
        for query_id, vector, code in zip(
            query_ids, query_vectors, self.coder.encode(query_vectors)
        ):
            hits = self._candidates(index, ids, query_id, code)
            scores = euclidean_distances(vectors[hits], vector)
            order = np.lexsort((ids[hits], scores))
            _, first_indices = np.unique(ids[hits[order]], return_index=True)
            top_k = order[np.sort(first_indices)[: self.k]]
            results.append(
                (np.full(len(top_k), query_id), ids[hits[top_k]], scores[top_k])
            )
        return pa.table(
            [np.concatenate(column) for column in zip(*results)],
            schema=_NEIGHBOUR_SCHEMA,
        )

    def _candidates(
        self, index: MultiIndex, ids: np.ndarray, query_id: int, code: np.ndarray
    ) -> np.ndarray:
        """Return the indices of rows within the Hamming radius, excluding the query's own id.

        The radius grows by one bit per substring until it covers `k` distinct ids or every row.
        """
        for radius in range(self.radius, (SUBSTRING_BITS + 1) * len(code), len(code)):
            hits = index.within(code, radius)
            hits = hits[ids[hits] != query_id]
            if len(distinct(ids[hits])) >= self.k:
                break
        return hits


def _filter_valid_embeddings(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    projected = df.select(
        col("vec_id").cast("long"), col("embedding").alias("embedding")
    )
    return projected.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)


def _replicate_across_grid(
    df: DataFrame, grid: dict[str, int], partition_axis: str
) -> DataFrame:
    """Hash each row to one block on `partition_axis` and replicate it along the other axis."""
    for axis, n_blocks in grid.items():
        hashed_block = pmod(xxhash64("vec_id"), n_blocks).cast("int")
        all_blocks = explode(sequence(lit(0), lit(n_blocks - 1)))
        df = df.withColumn(axis, hashed_block if axis == partition_axis else all_blocks)
    return df


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        flatten_list_array(table["embedding"])[0]
        .astype(np.float64)
        .reshape(len(table), -1)
    )
