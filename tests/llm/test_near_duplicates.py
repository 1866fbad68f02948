"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hailmill.llm import cliques, minhash, near_duplicates, reports
from hailmill.llm.frames import prefilter_by_bitmap
from hailmill.llm.minhash import SimilarityConfig
from hailmill.llm.near_duplicates import (
    BlockSize,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from tests.llm.made_up import (
    documents,
    replace_words,
    preserves_clashing_columns,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)


def make_numbered_words(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


def brute_force_clusters(rows):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").lower().split()
        shingles[doc_id] = {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        }
    degrees = dict.fromkeys(shingles, 0)
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in itertools.combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if 5 * overlap >= 4 * (len(shingles[a]) + len(shingles[b]) - overlap):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            clusters.update(dict.fromkeys(merged := clusters[a] | clusters[b], merged))
    return sorted(
        (doc_id, min(clusters[doc_id]), degrees[doc_id]) for doc_id in shingles
    )


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.9999), (0.5, 0.99), (0.95, 0.9), (1, 0.9)]
)
def test_banding_meets_target_recall_within_hash_budget(threshold, recall):
    bands, rows = SimilarityConfig(threshold=threshold, recall=recall).banding()
    assert bands * rows <= 128 and 1 - (1 - threshold**rows) ** bands >= recall


def test_band_collision_rate_matches_expected_probability():
    texts = [
        make_numbered_words(100 * n, 100 * n + size)
        for n in range(500)
        for size in (44, 54)
    ]
    bands = minhash.band_hashes(pa.array(texts), SimilarityConfig())
    collisions = bands[::2] == bands[1::2]
    assert np.mean(collisions) == pytest.approx(0.8**5, abs=0.02)
    assert collisions.any(axis=1).all()


@pytest.mark.parametrize(
    "size", [BlockSize(), BlockSize(texts=16)], ids=["whole", "in blocks"]
)
def test_clusters_and_degrees_match_brute_force(spark, size):
    original = generate_text(200, 1)
    passage = generate_text(120, 2)
    texts = [replace_words(original, n % 5, n) for n in range(90)]
    texts += [f"{passage} {generate_text(10 + n, 50 + n)}" for n in range(30)]
    texts += [make_numbered_words(8 * n, 8 * n + 100) for n in range(12)]
    texts += [
        make_numbered_words(900, 944),
        make_numbered_words(900, 954),
        make_numbered_words(900, 943),
    ]
    texts += [
        original.upper().replace(" ", "\n "),
        "two words",
        "Two  words",
        "two",
        "",
        None,
    ]
    rows = [(37 * n % 211 - 50, text) for n, text in enumerate(texts)]
    assert sorted(
        find_duplicate_clusters(documents(spark, rows), size=size).collect()
    ) == brute_force_clusters(rows)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9])
def test_texts_near_majority_shingle_set_form_a_clique(threshold):
    texts = [make_numbered_words(n % 29, 200 + n % 71 - 35) for n in range(400)]
    shingles = minhash.shingle_sets(pa.array(texts + [generate_text(200, 1), ""]), 5)
    slack = cliques.compute_slacks(
        shingles, cliques.get_majority_shingles(shingles), threshold
    )
    clique_indices = np.flatnonzero(slack >= 0)
    all_indices = np.arange(len(shingles))
    assert 1 < len(clique_indices) <= len(texts)
    assert (
        minhash.jaccard_matrix(shingles, clique_indices, clique_indices).min()
        >= threshold
    )
    assert (
        minhash.jaccard_matrix(shingles, all_indices, all_indices)[
            slack[:, None] + slack >= 0
        ].min()
        >= threshold
    )


@pytest.fixture
def sent(monkeypatch):
    """Record how many texts each join in the test sends to verification tasks."""
    original_compare = near_duplicates._compare
    sent_counts = []

    def compare_spy(assigned_df, similarity):
        sent_counts.append(
            assigned_df.selectExpr("inline(places)")
            .selectExpr("sum(partners)")
            .first()[0]
        )
        return original_compare(assigned_df, similarity)

    monkeypatch.setattr(near_duplicates, "_compare", compare_spy)
    return sent_counts


def test_large_clique_is_compared_only_with_non_members(spark, sent):
    original = generate_text(200, 1)
    texts = [f"{original} visitor{n}" for n in range(600)] + [
        f"{original} visitor7"
    ] * 3
    texts += [f"{original} {generate_text(size, size)}" for size in (40, 47, 48, 60)]
    rows = list(enumerate(texts))
    clusters = find_duplicate_clusters(documents(spark, rows), size=BlockSize(texts=8))
    assert sorted(clusters.collect()) == brute_force_clusters(rows)
    # Comparing every pair of blocks would send each text to about 75 tasks.
    assert sent[0] <= 3 * len(rows)


def test_star_cluster_is_deduplicated_without_all_pairs_comparison(spark, sent):
    original = generate_text(200, 1)
    # Each edited text is a near-duplicate of the original, but rarely of another edited text.
    texts = [replace_words(original, 4, n) for n in range(600)] + [original]
    texts += [f"{original} {make_numbered_words(0, size)}" for size in (45, 90, 400)]
    rows = list(enumerate(texts))
    deduplicated = drop_near_duplicates(
        documents(spark, rows), size=BlockSize(texts=32)
    ).collect()
    assert sorted(row.doc_id for row in deduplicated) == sorted(
        {row[1] for row in brute_force_clusters(rows)}
    )
    assert len(deduplicated) == 2
    assert sent[0] <= 6 * len(rows)


def test_bitmap_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(-50_000, 50_000)
    candidate_ids = [
        row.id
        for row in prefilter_by_bitmap(df, df.filter("id % 10 = 0"), "id").collect()
    ]
    assert set(candidate_ids) >= set(range(-50_000, 50_000, 10))
    assert len(candidate_ids) == len(set(candidate_ids)) < 10_100


def test_keeps_one_row_per_cluster_on_edge_case_input(spark):
    rows = make_edge_case_documents()
    rows += [(9100, replace_words(rows[3][1], 200, 1)), (9101, rows[-2][1] + " more")]
    docs = with_clashing_columns(documents(spark, rows))
    deduplicated = drop_near_duplicates(docs).collect()
    assert sorted(row.doc_id for row in deduplicated) == [
        9001,
        9004,
        9005,
        9006,
        9007,
        9007,
        9101,
    ]
    assert preserves_clashing_columns(deduplicated)
    clusters = find_duplicate_clusters(docs).collect()
    assert sorted(row[1:] for row in clusters if row.doc_id in (None, 9007, 9100)) == [
        (9001, 3),
        (9004, 1),
        (9007, 0),
        (9007, 1),
        (9007, 1),
        (9101, 1),
    ]


def test_empty_input_has_no_clusters(spark):
    docs = documents(spark, [])
    assert (
        find_duplicate_clusters(docs).collect()
        == drop_near_duplicates(docs).collect()
        == []
    )


def test_report_matches_brute_force_on_sample_documents(spark, small_sample_dir):
    docs = pq.read_table(f"{small_sample_dir}/documents.parquet").to_pydict()
    actual = reports.near_duplicate_classes(spark, small_sample_dir).collect()
    assert sorted(actual) == brute_force_clusters(zip(docs["doc_id"], docs["text"]))
