"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm.

The dimensions are split into m groups, each producing one list of partial scores per query.

1. Each shard selects the top k of each list as candidates. The k-th best full score among all
   candidates is a safe cutoff, because at least k rows reach it.
2. The cutoff is sent to every shard. A row can reach it only if one of its partial scores is at
   least cutoff / m, so all other rows are pruned.
3. Full scores are computed for the remaining rows, and the top k are returned.

Queries are scored against shards in blocks of bounded size, so neither side has to fit on a single
machine. Vectors are first quantised by rounding down to integers, which makes scores and ties exact.

Rows with a null id, a null vector, or a null or non-finite component are excluded. Shorter vectors
are zero-padded. Ties are broken by ascending id. Duplicate rows are separate candidates, while
queries are deduplicated by id, keeping the maximum vector. A query never matches rows with its own
id. Scores that overflow 64 bits raise an error. Other columns are ignored.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hailmill.llm import arrays
from hailmill.llm.frames import aggregate
from hailmill.sources.scratch import materialise

_NO_SCORE = -(1 << 63)
_CELL_BATCH_SIZE = 1 << 19
_SCORE_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


@dataclass(frozen=True)
class SearchConfig:
    """Search settings: ``k`` results per query, ``floor(scale * x)`` quantisation, ``lists`` dimension groups.

    Each task holds about ``shard_rows`` rows and ``block_rows`` queries; neither affects the result.
    """

    k: int = 20
    scale: float = 64
    lists: int = 2
    shard_rows: int = 65_536
    block_rows: int = 16_384


def _quantise_vectors(
    vectors: pa.ChunkedArray, num_dims: int, scale: float
) -> np.ndarray:
    list_array = vectors.combine_chunks()
    matrix = np.zeros((len(list_array), num_dims))
    has_value = np.arange(num_dims) < list_array.value_lengths().to_numpy()[:, None]
    matrix[has_value] = np.floor(
        list_array.flatten().to_numpy().astype(np.float64) * scale
    )
    return matrix


class _Tile:
    """Scores one block of queries against one shard of rows."""

    def __init__(self, queries: pa.Table, rows: pa.Table, config: SearchConfig):
        self.search, self.queries = config, queries
        self.query_ids = queries["id"].to_numpy()
        self.row_ids = rows["id"].to_numpy()
        num_dims = max(table["width"].to_numpy().max() for table in (queries, rows))
        query_matrix, row_matrix = (
            _quantise_vectors(t["vector"], num_dims, config.scale)
            for t in (queries, rows)
        )
        score_bound = (np.abs(query_matrix) @ np.abs(row_matrix).max(axis=0)).max()
        if score_bound >= 2.0**62:
            raise OverflowError(
                "inner products of the scaled vectors do not fit in 64 bits"
            )
        if score_bound >= 2.0**53:
            query_matrix, row_matrix = query_matrix.astype(np.int64), row_matrix.astype(
                np.int64
            )
        self.groups = list(
            zip(
                *(
                    np.array_split(m, config.lists, axis=1)
                    for m in (query_matrix, row_matrix)
                )
            )
        )

    def _score_lists(self) -> Iterator[tuple[int, list[np.ndarray], np.ndarray]]:
        """Yield each query batch's start index, partial scores, and mask excluding self-matches."""
        batch_size = max(1, _CELL_BATCH_SIZE // len(self.row_ids))
        for start in range(0, len(self.query_ids), batch_size):
            batch = slice(start, start + batch_size)
            partial_scores = [
                (queries[batch] @ rows.T).astype(np.int64)
                for queries, rows in self.groups
            ]
            yield start, partial_scores, self.query_ids[batch, None] != self.row_ids

    def _resolve(
        self,
        start: int,
        partial_scores: list[np.ndarray],
        is_candidate: np.ndarray,
        cutoffs: np.ndarray,
    ) -> pa.Table:
        """Return each query's top k candidates whose full score reaches the cutoff."""
        query_idx, row_idx = np.nonzero(is_candidate)
        scores = sum(partial[query_idx, row_idx] for partial in partial_scores)
        meets_cutoff = scores >= cutoffs[query_idx]
        query_idx, ids, scores = (
            query_idx[meets_cutoff],
            self.row_ids[row_idx[meets_cutoff]],
            scores[meets_cutoff],
        )
        order = np.lexsort((ids, -scores, query_idx))
        top_idx = order[
            np.arange(len(order)) - np.searchsorted(query_idx, query_idx)
            < self.search.k
        ]
        columns = [
            self.query_ids[start + query_idx[top_idx]],
            ids[top_idx],
            scores[top_idx],
        ]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    def nominees(self) -> Iterator[pa.Table]:
        """Select candidates (phase 1). Partial scores can be negative, so a safe cutoff needs full scores."""
        k = min(self.search.k, len(self.row_ids))
        for start, partial_scores, eligible in self._score_lists():
            is_candidate = np.zeros_like(eligible)
            for partial in partial_scores:
                order = np.argpartition(
                    np.where(eligible, partial, _NO_SCORE), -k, axis=1
                )
                np.put_along_axis(is_candidate, order[:, -k:], True, axis=1)
            yield self._resolve(
                start,
                partial_scores,
                is_candidate & eligible,
                np.full(len(is_candidate), _NO_SCORE),
            )

    def finalists(self) -> Iterator[pa.Table]:
        """Run phases 2 and 3. A row's partial scores are co-located, so no shuffle is needed in between."""
        for start, partial_scores, eligible in self._score_lists():
            cutoffs = self.queries["cutoff"].to_numpy()[start : start + len(eligible)]
            threshold = cutoffs[:, None] // len(partial_scores)
            meets_threshold = np.logical_or.reduce(
                [partial >= threshold for partial in partial_scores]
            )
            yield self._resolve(
                start, partial_scores, meets_threshold & eligible, cutoffs
            )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    all_finite_expr = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return vectors.filter(f"vec_id IS NOT NULL AND {all_finite_expr}").selectExpr(
        "CAST(vec_id AS bigint) AS id", "embedding AS vector"
    )


def _replicate_to_tiles(
    vectors: DataFrame,
    partition_key: str,
    replica_key: str,
    partition_counts: dict[str, int],
):
    """Hash each vector to one ``partition_key`` value and replicate it to every ``replica_key`` value."""
    return vectors.selectExpr(
        "*",
        "size(vector) AS width",
        f"int(pmod(xxhash64(id), {partition_counts[partition_key]})) AS {partition_key}",
        f"explode(sequence(0, {partition_counts[replica_key] - 1})) AS {replica_key}",
    ).groupBy("block", "shard")


def top_k(
    vectors: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return top-k matches as ``query_id, rank, vec_id, score``. Both inputs need ``vec_id, embedding``."""
    valid_vectors = _filter_valid_vectors(vectors)
    unique_queries = materialise(
        aggregate(_filter_valid_vectors(queries), ["id"], "max(vector) AS vector")
    )
    num_blocks = max(1, ceil(unique_queries.count() / config.block_rows))
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        ceil(vectors.count() / config.shard_rows), ceil(2 * parallelism / num_blocks)
    )
    partition_counts = {"block": num_blocks, "shard": num_shards}

    def run_phase(
        phase: Callable[[_Tile], Iterator[pa.Table]], phase_queries: DataFrame
    ) -> DataFrame:
        def score_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
            if block.num_rows and shard.num_rows:
                return pa.concat_tables(phase(_Tile(block, shard, config)))
            return pa.table(
                dict.fromkeys(("query_id", "vec_id", "score"), np.zeros(0, np.int64))
            )

        tiles = _replicate_to_tiles(
            phase_queries, "block", "shard", partition_counts
        ).cogroup(
            _replicate_to_tiles(valid_vectors, "shard", "block", partition_counts)
        )
        rank_expr = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
        ranked = tiles.applyInArrow(score_tile, _SCORE_SCHEMA).selectExpr(
            "query_id", rank_expr, "vec_id", "score"
        )
        return ranked.filter(f"rank <= {config.k}")

    kth_scores = run_phase(_Tile.nominees, unique_queries).filter(f"rank = {config.k}")
    with_cutoffs = unique_queries.join(
        kth_scores.selectExpr("query_id AS id", "score"), "id", "left"
    ).selectExpr("id", "vector", f"coalesce(score, {_NO_SCORE}L) AS cutoff")
    return run_phase(_Tile.finalists, with_cutoffs)
