"""Test the array helpers, salted group aggregates and connected components."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from hailmill.llm import arrays
from hailmill.llm.components import find_connected_components
from hailmill.llm.frames import with_group_aggregates
from tests.llm.made_up import table


@settings(deadline=None, database=None)
@given(st.lists(st.text("aB é\n\u2003", max_size=12), min_size=1, max_size=6))
def test_split_words_matches_python_and_hashes_are_position_independent(texts):
    words, offsets = arrays.split_words(pa.array(["skipped", *texts])[1:])
    word_list = words.to_pylist()
    assert [word_list[a:b] for a, b in zip(offsets, offsets[1:])] == [
        t.lower().split() for t in texts
    ]
    expected_hashes = [arrays.hash_words(pa.array([word]))[0] for word in word_list]
    assert list(arrays.hash_words(words)) == expected_hashes
    assert len(set(expected_hashes)) == len(set(word_list))


def test_trailing_space_is_dropped_regardless_of_freed_memory_contents():
    for size in range(1, 200):
        pc.binary_repeat(pa.array([b"\xff"]), 2 * size)
        assert arrays.split_words(pa.array(["a" * size + " "]))[0].to_pylist() == [
            "a" * size
        ]


def test_slices_preserve_text_boundaries_and_order():
    texts = ["ab", "", "c" * 9, "de", "fg", "h", ""]
    parts = [part.to_pylist() for part in arrays.iter_slices(pa.array(texts), limit=4)]
    assert parts == [["ab", ""], ["c" * 9], ["de", "fg"], ["h", ""]]
    assert list(arrays.expand_ranges(np.array([5, 0, 2]), np.array([2, 0, 3]))) == [
        5,
        6,
        2,
        3,
        4,
    ]


def test_group_aggregates_spread_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(3000).selectExpr("id", "if(id < 2000, -1, id) AS key")
    totals = with_group_aggregates(df, ["key"], "count(*) AS size", spread_by="id")
    actual = totals.selectExpr("*", "spark_partition_id() AS task").collect()
    assert sorted((row.id, row.size) for row in actual) == [
        (row_id, 2000 if row_id < 2000 else 1) for row_id in range(3000)
    ]
    assert max(np.bincount([row.task for row in actual if row.key == -1])) < 700


def test_chain_and_star_components_use_minimum_node_as_root(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(200, leaf) for leaf in range(100, 130)] * 2
    roots = find_connected_components(table(spark, edges, node="bigint", root="bigint"))
    expected = [(node, 0) for node in range(1, 40)] + [
        (n, 100) for n in (*range(101, 130), 200)
    ]
    assert sorted(roots.collect()) == expected
