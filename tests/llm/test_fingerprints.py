"""Test piecewise fingerprints against a byte-by-byte reference and check their sensitivity to edits."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hailmill.llm import arrays, fingerprints
from hailmill.llm.fingerprints import fingerprint, fingerprint_similarity
from tests.llm.made_up import (
    documents,
    replace_words,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)

BASE64_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


def collapse_repeats(hashes):
    for period in range(1, 17):
        collapsed, pos = [], 0
        while pos < len(hashes):
            if (
                pos >= period
                and hashes[pos : pos + period] == hashes[pos - period : pos]
            ):
                pos += period
            else:
                collapsed.append(hashes[pos])
                pos += 1
        hashes = collapsed
    return hashes


def byte_by_byte(text):
    data = text.encode()

    def find_boundaries(block_size):
        windows = (
            (end, int.from_bytes(data[end - 7 : end], "little"))
            for end in range(7, len(data))
        )
        return [
            end
            for end, x in windows
            if (x + 1) * arrays.GOLDEN_GAMMA % 2**64 < 2**64 // block_size
        ]

    def compute_signature(block_size):
        bounds = sorted({0, *find_boundaries(block_size), len(data)})
        chunks = pa.array([data[a:b] for a, b in zip(bounds, bounds[1:])], pa.binary())
        hashes = collapse_repeats(arrays.hash_words(chunks).tolist())
        return "".join(BASE64_ALPHABET[value % 64] for value in hashes)

    block_size = 2
    while 64 * block_size < len(data):
        block_size *= 2
    while block_size > 2 and len(find_boundaries(block_size)) < 21:
        block_size //= 2
    return f"{block_size}:{compute_signature(block_size)}:{compute_signature(2 * block_size)}"


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def compute_similarity(left, right):
    fingerprint_pair = fingerprints.compute_fingerprints(pa.array([left, right]))
    return fingerprints.compute_fingerprint_similarities(
        fingerprint_pair[:1], fingerprint_pair[1:]
    )[0]


def test_batched_fingerprints_match_per_text_reference():
    texts = [
        "",
        "a",
        "é" * 400,
        "",
        "ab " * 900,
        *(generate_text(n, n) for n in (2, 9, 30, 200, 1500)),
        "",
    ]
    assert fingerprints.compute_fingerprints(pa.array(texts)).to_pylist() == [
        *map(byte_by_byte, texts)
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(*[st.text("abc", max_size=64)] * 2), min_size=1, max_size=5))
def test_edit_distances_match_levenshtein_reference(pairs):
    pairs.append(("ab" * 32, "ba" * 31 + "c"))
    actual = fingerprints.edit_distances(*map(pa.array, zip(*pairs)))
    assert list(actual) == [levenshtein(*pair) for pair in pairs]


def test_edit_distances_support_any_signature_length():
    signatures = [
        "".join(filter(str.isascii, generate_text(90, n)))[:n]
        for n in (0, 1, 64, 65, 129, 200)
    ]
    pairs = [(left, right) for left in signatures for right in signatures]
    actual = fingerprints.edit_distances(*map(pa.array, zip(*pairs)))
    assert list(actual) == [levenshtein(*pair) for pair in pairs]


def test_shared_repetitive_prefix_does_not_inflate_similarity():
    prefixes = [
        ((generate_text(1 + seed % 9, seed) + "\n") * 600)[:2000] for seed in range(60)
    ]
    for prefix in prefixes:
        assert (
            compute_similarity(
                prefix + generate_text(300, 1), prefix + generate_text(300, 2)
            )
            < 0.4
        )
    texts = [prefix + generate_text(300, 1) for prefix in prefixes]
    actual = fingerprints.compute_fingerprints(pa.array(texts))
    assert actual.to_pylist() == [*map(byte_by_byte, texts)]


def test_long_signatures_are_not_truncated():
    texts = [
        generate_text(900, seed).encode()[:4096].decode(errors="ignore")
        for seed in range(20)
    ]
    actual = fingerprints.compute_fingerprints(pa.array(texts)).to_pylist()
    assert max(len(digest.split(":")[1]) for digest in actual) > 64
    assert actual == [*map(byte_by_byte, texts)]


@pytest.mark.parametrize("seed", range(5))
def test_similarity_decreases_with_edit_size(seed):
    text = generate_text(900, seed)
    other = generate_text(900, seed + 100)
    assert compute_similarity(text, text) == 1
    assert compute_similarity(text, "Inserted. " + replace_words(text, 2, seed)) > 0.75
    assert (
        0.3
        < compute_similarity(text, text + other)
        == compute_similarity(text + other, text)
        < 0.75
    )
    assert compute_similarity(text, other) < 0.2
    assert compute_similarity(text, text[:200]) == 0


def test_all_edge_case_rows_are_fingerprinted(spark):
    rows = make_edge_case_documents()
    docs = with_clashing_columns(documents(spark, rows)).withColumn(
        "own", fingerprint("text")
    )
    actual = docs.select(
        "text",
        "own",
        fingerprint_similarity("own", "own"),
        fingerprint_similarity("own", "lang"),
    ).collect()
    assert len(actual) == len(rows)
    assert all(row[1:] == (byte_by_byte(row.text or ""), 1, None) for row in actual)
    assert documents(spark, []).select(fingerprint("text")).collect() == []
