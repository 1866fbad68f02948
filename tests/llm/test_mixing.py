"""Test Pfair source mixing: scheduling windows, the lag bound and the stopping condition."""

from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hailmill.llm import mixing, reports
from hailmill.llm.mixing import (
    BlockConfig,
    compute_damped_weights,
    mix_sources,
    pfair_period,
    schedule_sources,
)
from hailmill.sources.scratch import materialise
from tests.llm.made_up import (
    documents,
    preserves_clashing_columns,
    make_edge_case_documents,
    with_clashing_columns,
)


def make_source_documents(spark, **sizes):
    names = [name for name, size in sizes.items() for _ in range(size)]
    return documents(spark, [(n, "x" * (n % 7), name) for n, name in enumerate(names)])


def assert_proportional_order(order, weights):
    source_counts = Counter()
    for elapsed, source in enumerate(order, 1):
        source_counts[source] += 1
        for name, weight in weights.items():
            assert (
                abs(
                    source_counts[name]
                    - Fraction(weight * elapsed, sum(weights.values()))
                )
                < 1
            )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=8))
def test_source_lag_stays_below_one_block(shares):
    order = sorted(
        (slot, n) for n, slots in enumerate(pfair_period(shares)) for slot in slots
    )
    assert [slot for slot, _ in order] == list(range(sum(shares)))
    assert_proportional_order([source for _, source in order], dict(enumerate(shares)))


def test_blocks_are_scheduled_within_windows_until_a_source_is_exhausted(spark):
    weights = {"a": 5, "b": 3, "c": 2}
    docs = make_source_documents(spark, a=900, b=120, c=200, unnamed=5)
    rows = schedule_sources(
        docs, weights | {"absent": 4}, BlockConfig(size=4)
    ).collect()
    scheduled = [row for row in rows if row.source != "unnamed"]
    assert len(rows) == 1225 and all(
        row.slot is None for row in rows if row.source == "unnamed"
    )
    assert all(row.release <= row.slot < row.deadline for row in scheduled)
    assert {row.source: row.weight for row in scheduled} == {
        "a": 0.5,
        "b": 0.3,
        "c": 0.2,
    }

    block_sizes = Counter((row.slot, row.source) for row in rows if row.in_mix)
    assert set(block_sizes.values()) == {4}
    assert [slot for slot, _ in sorted(block_sizes)] == list(range(101))
    assert_proportional_order([source for _, source in sorted(block_sizes)], weights)
    assert sorted(
        schedule_sources(docs.coalesce(1), weights, BlockConfig(size=4)).collect()
    ) == sorted(rows)


def test_small_source_repeats_each_epoch_and_output_is_ordered(spark):
    weights = {"a": 1, "b": 1}
    mixed = mix_sources(
        make_source_documents(spark, a=100, b=10), weights, BlockConfig(epochs=3)
    ).collect()
    assert [row.source for row in mixed] == ["a", "b"] * 30 + ["a"]
    assert Counter(Counter(row.doc_id for row in mixed).values()) == {1: 31, 3: 10}


def test_weights_can_apply_to_character_counts(spark):
    block_config = BlockConfig(size=50, units="length(text)")
    mixed = mix_sources(
        make_source_documents(spark, a=1000, b=300), {"a": 2, "b": 1}, block_config
    )
    char_counts = dict(mixed.groupBy("source").sum("n_chars").collect())
    assert char_counts["b"] == sum(n % 7 for n in range(1000, 1300))
    assert abs(char_counts["a"] - 2 * char_counts["b"]) < 4 * block_config.size


def test_damping_downweights_only_large_sources(spark):
    docs = make_source_documents(spark, hot=400, b=50, c=30, d=19, e=1)
    small_weights = {"b": 50, "c": 30, "d": 19, "e": 1}
    assert dict(compute_damped_weights(docs).collect()) == {"hot": 200, **small_weights}
    assert dict(compute_damped_weights(docs, exponent=0).collect()) == {
        "hot": 100,
        **small_weights,
    }


def test_long_tail_sources_retain_all_documents(spark):
    tail_sizes = {f"site{n}": 2 for n in range(1500)}
    docs = make_source_documents(spark, hot=3000, **tail_sizes)
    source_counts = Counter(
        row.source for row in mix_sources(docs, compute_damped_weights(docs)).collect()
    )
    assert 109 <= source_counts.pop("hot") < 218
    assert source_counts == tail_sizes


def test_tiny_sources_are_fully_retained_in_large_input(spark):
    source_expr = """CASE WHEN id < 1 THEN NULL WHEN id < 6 THEN 'tiny' WHEN id < 9006 THEN 'b'
        WHEN id < 18013 THEN 'c' ELSE 'hot' END AS source"""
    docs = spark.range(60_000).selectExpr("id AS doc_id", source_expr)
    rows = schedule_sources(docs, compute_damped_weights(docs)).collect()
    source_counts = Counter(row.source for row in rows if row.in_mix)
    assert 22_446 <= source_counts.pop("hot") < 22_450
    assert source_counts == {None: 1, "tiny": 5, "b": 9000, "c": 9007}
    assert all(row.release <= row.slot < row.deadline for row in rows)
    shares = {"b": 9000, "c": 9007, "hot": 22_446, "tiny": 5, None: 1}
    for name, slots in zip(shares, pfair_period([*shares.values()])):
        assert (
            sorted(row.slot for row in rows if row.source == name)[: len(slots)]
            == slots
        )


@pytest.mark.parametrize(
    "shares, size",
    [
        ([150, 75, 75, 1, 1, 2, 7], 160),
        ([211, 97, 53, 53, 31, 29], 9),
        ([90, *[1, 3] * 20], 95),
    ],
    ids=["past a period", "part of a period", "more sources than slots in a stretch"],
)
def test_chunked_schedule_matches_single_pass(spark, monkeypatch, shares, size):
    monkeypatch.setattr(mixing, "_STRETCH_SLOTS", 7)
    weights = {f"s{n:02d}": share for n, share in enumerate(shares)}
    slots_by_source = dict(zip(weights, pfair_period(shares)))
    rows = schedule_sources(
        make_source_documents(spark, **dict.fromkeys(weights, size)), weights
    ).collect()
    assert len(rows) == size * len(shares)
    for row in rows:
        periods, block_offset = divmod(row.block, weights[row.source])
        assert (
            row.slot
            == periods * sum(shares) + slots_by_source[row.source][block_offset]
        )


def test_supports_very_large_weights(spark):
    weights = {"a": 2 * 10**18 + 1, "b": 10**18}
    order = [
        row.source
        for row in mix_sources(
            make_source_documents(spark, a=50, b=10), weights
        ).collect()
    ]
    assert order.count("b") == 10
    assert_proportional_order(order, weights)


def test_schedules_all_edge_case_rows_and_preserves_columns(spark):
    docs = with_clashing_columns(documents(spark, make_edge_case_documents()))
    weights = {"web": 6, "books": 2, None: 3}
    rows = schedule_sources(docs.selectExpr("*", "'old' AS slot"), weights).collect()
    assert sorted(row.slot for row in rows if row.in_mix) == list(range(11))
    assert preserves_clashing_columns(rows)
    mixed = mix_sources(docs.selectExpr("*", "'old' AS slot"), weights).collect()
    assert (
        preserves_clashing_columns(mixed)
        and [row.slot for row in mixed] == ["old"] * 11
    )


def count_shuffles_with_column(plan, column):
    children = plan.children()
    child_shuffles = sum(
        count_shuffles_with_column(children.apply(n), column)
        for n in range(children.size())
    )
    return child_shuffles + (
        plan.nodeName() == "Exchange" and f"{column}:" in plan.schema().catalogString()
    )


def test_text_is_shuffled_only_twice_with_broadcast_disabled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    mixed = mix_sources(
        materialise(make_source_documents(session, a=20, b=10)), {"a": 1, "b": 1}
    )
    assert (
        count_shuffles_with_column(mixed._jdf.queryExecution().executedPlan(), "text")
        == 2
    )
    assert [row.source for row in mixed.collect()] == ["a", "b"] * 10 + ["a"]


def test_rows_with_duplicate_or_null_ids_appear_once_per_epoch(spark):
    rows = [(1, "p", "a"), (1, "q", "a"), (None, "r", None), (None, "s", None)]
    mixed = mix_sources(
        documents(spark, rows), {"a": 1, None: 1}, BlockConfig(epochs=2)
    ).collect()
    assert [row.source for row in mixed] == ["a", None] * 4
    for epoch in (mixed[:4], mixed[4:]):
        assert sorted(row.text for row in epoch) == ["p", "q", "r", "s"]


def test_handles_empty_input_and_non_positive_weights(spark):
    docs = documents(spark, [])
    assert mix_sources(docs, compute_damped_weights(docs)).collect() == []
    assert mix_sources(make_source_documents(spark, a=3), {"a": 0}).collect() == []
    with pytest.raises(ValueError, match="negative"):
        schedule_sources(docs, {"a": -1})


def test_sample_documents_have_unique_slots(spark, sample_dir):
    rows = reports.source_schedule(spark, sample_dir).collect()
    assert (
        len({row.doc_id for row in rows})
        == len({row.slot for row in rows})
        == len(rows)
        == 1000
    )
