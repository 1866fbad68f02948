"""Test suffix arrays against naive sorting, and span deduplication against a sliding-window reference."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hailmill.llm import reports
from hailmill.llm.repeated_spans import SizeLimits, remove_repeated_spans
from hailmill.llm.suffix_array import common_prefix_lengths, suffix_array
from tests.llm.made_up import (
    documents,
    replace_words,
    preserves_clashing_columns,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)

RESULT_COLUMNS = ("doc_id", "n_bytes", "n_removed", "n_spans", "kept")


def brute_force_span_dedup(rows, window_size=100):
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if (window := data[start : start + window_size]) in seen:
                removal_mask[start : start + window_size] = b"\1" * window_size
            seen.add(window)
        retained_bytes = bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )
        results.append(
            (
                doc_id,
                len(data),
                sum(removal_mask),
                len(re.findall(b"\1+", removal_mask)),
                retained_bytes,
            )
        )
    return results


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 97, 98, 255]), max_size=60).map(bytes),
    st.integers(1, 70),
)
def test_suffix_and_lcp_arrays_match_reference(text, depth):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data, depth)
    prefixes = [text[start : start + depth] for start in order]
    assert sorted(order) == list(range(len(text)))
    assert prefixes == sorted(prefixes, key=lambda prefix: prefix.ljust(depth, b"\0"))
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert list(common_prefix_lengths(data, order, depth)) == expected_lcp


@pytest.mark.parametrize(
    "sizes",
    [SizeLimits(), SizeLimits(chunk=300, block=9000, shard=4000, copies=8)],
    ids=["one shard", "spread over several passes"],
)
def test_matches_brute_force_on_shared_passages_duplicates_and_periodic_text(
    spark, sizes
):
    passage = generate_text(60, 1)
    line = generate_text(9, 2)
    original = generate_text(150, 3)
    texts = [
        f"{generate_text(n % 25, n)} {passage} {generate_text(20, -n)}"
        for n in range(10, 70)
    ]
    texts += [
        f"{generate_text(12, n % 7)}{line}{generate_text(12, n % 5)}" for n in range(40)
    ]
    texts += [replace_words(original, n % 3, n) for n in range(40)]
    texts += [
        "ab" * 50,
        "ab" * 51,
        "z" * 100,
        "y" * 101,
        "\0" * 700,
        "é😀" * 400,
        "q" * 99,
        "q" * 99,
    ]
    texts += [
        passage[:60],
        passage[60:120],
        "k" + generate_text(30, 4),
        "ö" + generate_text(30, 4),
        "",
        None,
    ]
    rows = [(37 * n % 211 - 50, text) for n, text in enumerate(texts)]
    actual = remove_repeated_spans(documents(spark, rows), sizes=sizes).select(
        *RESULT_COLUMNS
    )
    assert sorted(actual.collect()) == brute_force_span_dedup(rows)


def test_matches_brute_force_with_short_windows_on_binary_alphabet(spark):
    rng = random.Random(5)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(90)))) for n in range(120)]
    sizes = SizeLimits(chunk=40, block=1500, shard=700, copies=16)
    actual = remove_repeated_spans(documents(spark, rows), 13, sizes).select(
        *RESULT_COLUMNS
    )
    assert sorted(actual.collect()) == brute_force_span_dedup(rows, 13)


def test_edge_case_rows_preserve_columns_and_null_ids_sort_last(spark):
    rows = make_edge_case_documents()
    rows.append((10**18, rows[-2][1], None))
    actual = remove_repeated_spans(
        with_clashing_columns(documents(spark, rows))
    ).collect()
    assert len(actual) == len(rows) and preserves_clashing_columns(actual)
    assert {row.doc_id: row.kept for row in actual if row.n_removed} == {
        9005: b"x",
        None: b"",
    }
    assert all(
        row.kept == (row.text or "").encode() for row in actual if not row.n_removed
    )
    assert remove_repeated_spans(documents(spark, [])).collect() == []


def test_report_matches_brute_force_on_sample_documents(spark, small_sample_dir):
    docs = pq.read_table(f"{small_sample_dir}/documents.parquet").to_pydict()
    expected = brute_force_span_dedup(zip(docs["doc_id"], docs["text"]))
    actual = sorted(reports.repeated_passages(spark, small_sample_dir).collect())
    assert actual == [
        (*counts, hashlib.sha256(retained_bytes).hexdigest())
        for *counts, retained_bytes in expected
    ]
