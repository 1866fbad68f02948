"""Test top-k vector search against brute-force pairwise scoring."""

import math
import random

import duckdb
import pytest
from pyspark.errors import PythonException

from hailmill.llm import reports
from hailmill.llm.search import SearchConfig, top_k
from tests.comparing import assert_same_rows
from tests.llm.made_up import table, with_clashing_columns


def make_vectors_df(spark, rows):
    return with_clashing_columns(
        table(spark, rows, vec_id="bigint", embedding="array<double>")
    )


def brute_force_top_k(rows, query_ids, k):
    quantised_rows = [
        (vec_id, [math.floor(64 * x) for x in vector])
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    results = []
    for query_id, query in dict(
        row for row in quantised_rows if row[0] in query_ids
    ).items():
        scores = [
            (-sum(map(math.prod, zip(query, v))), n)
            for n, v in quantised_rows
            if n != query_id
        ]
        results += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize(
    "search",
    [
        SearchConfig(k=5),
        SearchConfig(k=3, lists=4, shard_rows=30, block_rows=4),
        SearchConfig(k=500, lists=9),
    ],
    ids=["default", "small tiles", "fewer rows than k"],
)
def test_results_are_exact_with_ties_negative_scores_and_edge_case_vectors(
    spark, search
):
    rng = random.Random(4)
    rows = [(n, [rng.uniform(0, 1) for _ in range(6)]) for n in range(150)]
    rows += [(n, [0.9] * 6) for n in range(150, 200)] + [
        (200, [-0.5] * 6),
        (210, [0.0] * 6),
    ]
    rows += [
        (220, None),
        (230, [1.0, None]),
        (240, [math.nan]),
        (241, [-math.inf]),
        (250, []),
    ]
    rows += [
        (260, [3.0, 3.0]),
        (260, [3.0, 3.0]),
        (None, [9.0] * 6),
        (270, [3e6 + 0.02, -1e6]),
    ]
    vectors = make_vectors_df(spark, rows)
    actual = top_k(vectors, vectors.filter("vec_id % 10 = 0"), search)
    assert sorted(actual.collect()) == brute_force_top_k(
        rows, range(0, 300, 10), search.k
    )


def test_scores_beyond_double_precision_are_exact_and_int64_overflow_raises(spark):
    rows = [
        (1, [3e6 + 1 / 64, 1.0]),
        (2, [3e6 + 3 / 64, 1 / 64]),
        (3, [3e6 + 3 / 64, 2 / 64]),
    ]
    vectors = make_vectors_df(spark, rows)
    overflow_vectors = make_vectors_df(spark, [(1, [1e20]), (2, [1e20])])
    assert sorted(top_k(vectors, vectors).collect()) == brute_force_top_k(
        rows, {1, 2, 3}, 20
    )
    with pytest.raises(PythonException, match="64 bits"):
        top_k(overflow_vectors, overflow_vectors).collect()


def test_returns_no_results_without_queries_or_candidates(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(1, [1.0])])
    for vectors, queries in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert top_k(vectors, queries).collect() == []


def test_report_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
        "embeddings"
    )
    expected = connection.sql(reports.NEAREST_VECTORS_SQL).to_arrow_table()
    assert_same_rows(reports.nearest_vectors(spark, sample_dir), expected)
