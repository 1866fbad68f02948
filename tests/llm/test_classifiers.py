"""Tests for the quality and toxicity classifiers against reference formulas and held-out labels."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from hailmill.llm import quality, reports, toxicity
from hailmill.sources.inputs import read_as_stored
from tests.llm.made_up import (
    documents,
    preserves_clashing_columns,
    make_edge_case_documents,
    generate_text,
    table,
    with_clashing_columns,
    words,
)

# Synthetic placeholders for real insults.
INSULTS = ("zorblatt", "quaxxity", "vypwrench")


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id="bigint", label="int")


def junk(seed):
    tokens = words(80, seed)
    variants = (
        " ".join(tokens[:3] * 30),
        "!! ".join(tokens).upper(),
        " | ".join(tokens),
    )
    return variants[seed % len(variants)]


def make_toxic_text(seed, length=60, insult=None):
    rng = random.Random(seed)
    tokens = words(length, seed)
    for _ in range(1 + length // 50):
        tokens.insert(rng.randrange(length), insult or rng.choice(INSULTS))
    return " ".join(tokens)


def scores_of_quality(docs, labels):
    return quality.score_quality(docs, labels)


def scores_of_toxicity(docs, labels):
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))


def test_text_statistics_match_hand_computed_values():
    stats = quality.text_statistics(pa.array(["", "Él él said, él él 4#"]))
    ratios = [1 / 15, 1 / 15, 1 / 15, 1 / 15, 5 / 6, 3 / 6, 2 / 6, 1 / 6]
    assert not stats[0].any()
    assert stats[1] == pytest.approx(
        [np.log(7), np.log(3.5), *np.arcsin(np.sqrt(ratios))]
    )


def test_quality_scores_match_gaussian_posterior_with_shrinkage(spark):
    texts = [generate_text(3 + n, n) for n in range(60)]
    labels = np.array([n % 3 > 0 for n in range(60)])
    features = quality.text_statistics(pa.array(texts))
    priors = np.array([21, 41]) / 62
    class_covs = [np.cov(features[labels == label].T, bias=True) for label in (0, 1)]
    densities = []
    for label in (0, 1):
        blended_cov = 0.5 * class_covs[label] + 0.5 * (
            priors[0] * class_covs[0] + priors[1] * class_covs[1]
        )
        covariance = 0.8 * blended_cov + np.diag(0.2 * features.var(axis=0) + 1e-4)
        centered = features - features[labels == label].mean(axis=0)
        distances = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        densities.append(
            priors[label] * np.exp(-distances / 2) / np.linalg.det(covariance) ** 0.5
        )

    labels_df = make_labels_df(spark, enumerate(map(int, labels)))
    shrinkage = quality.Shrinkage(pooled=0.5, diagonal=0.2)
    scores = quality.score_quality(
        documents(spark, enumerate(texts)), labels_df, shrinkage
    )
    assert [s for _, s in sorted(scores.collect())] == pytest.approx(
        densities[1] / sum(densities)
    )


def test_quality_filter_keeps_unlabelled_prose_and_preserves_columns(spark):
    rows = [
        (n, junk(n) if n % 4 == 0 else generate_text(30 + 2 * n, n)) for n in range(120)
    ]
    docs = with_clashing_columns(documents(spark, rows))
    labels = make_labels_df(spark, [(n, int(n % 4 > 0)) for n in range(80)])
    filtered_df = quality.filter_by_quality(
        docs, quality.fit_quality(quality.document_statistics(docs), labels)
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        n for n in range(120) if n % 4
    ]
    assert preserves_clashing_columns(filtered_df.collect())


@pytest.fixture(scope="module")
def insult_examples(spark):
    rows = [
        (n, make_toxic_text(n) if n % 4 == 0 else generate_text(60, n))
        for n in range(240)
    ]
    return documents(spark, rows), make_labels_df(
        spark, [(n, int(n % 4 == 0)) for n in range(240)]
    )


def test_toxicity_model_generalizes_to_unseen_misspellings(spark, insult_examples):
    model = toxicity.fit_toxicity(*insult_examples)
    spellings = ["ZORBLATT!!", "zorblattt", "quaxxitie", "vypwrenches", "xzorblatt"]
    texts = [make_toxic_text(500, insult=spelling) for spelling in spellings]
    texts += [
        make_toxic_text(501, length=30_000),
        generate_text(30_000, 502),
        generate_text(60, 503),
        "",
    ]
    scores = sorted(
        toxicity.score_toxicity(documents(spark, enumerate(texts)), model).collect()
    )
    assert [score >= 0.5 for _, score in scores] == [True] * 6 + [False] * 3


def test_toxicity_score_matches_softmax_of_mean_subword_embedding(insult_examples):
    model = toxicity.fit_toxicity(*insult_examples, toxicity.TrainingConfig(steps=3))
    padded_words = ["<a>", "<zorblatt>", "<hühü>", "<zorblatt>"]
    ngrams = [
        w[i : i + n]
        for w in padded_words
        for n in (3, 4, 5)
        for i in range(len(w) - n + 1)
    ]
    embeddings = dict(zip(model.vocabulary.tolist(), model.vectors))
    hashes = toxicity.arrays.hash_words(pa.array(ngrams)).view(np.int64).tolist()
    logits = (
        sum(embeddings.get(ngram_hash, 0) for ngram_hash in hashes)
        / len(ngrams)
        @ model.weights
        + model.bias
    )
    bags = toxicity.subword_bags(
        pa.array(["A zorblatt, hühü (Zorblatt)"]), model.vocabulary
    )
    assert model.probability(bags, 1) == pytest.approx(
        np.exp(logits[1]) / np.exp(logits).sum()
    )


@pytest.mark.parametrize("bound", [{"max_examples": 100}, {"max_entries": 500}])
def test_collected_training_data_respects_limits(insult_examples, monkeypatch, bound):
    monkeypatch.setattr(
        toxicity, "train", lambda _, bags, labels, config: (bags, labels)
    )
    config = toxicity.TrainingConfig(**bound)
    bags, labels = toxicity.fit_toxicity(*insult_examples, config)
    assert 0 < len(labels) <= min(config.max_examples, 239)
    assert 0 < len(bags.gram) <= config.max_entries


@pytest.mark.parametrize("classify", [scores_of_quality, scores_of_toxicity])
def test_scores_every_row_with_edge_case_documents_and_labels(spark, classify):
    rows = [
        (n, make_toxic_text(n) if n % 2 else junk(n)) for n in range(80)
    ] + make_edge_case_documents()
    edge_case_labels = [
        (None, 1),
        (9001, 0),
        (9002, None),
        (9003, 7),
        (9007, 1),
        (9007, 0),
        (-5, 1),
    ]
    labels = make_labels_df(spark, [(n, n % 2) for n in range(80)] + edge_case_labels)
    scores = classify(with_clashing_columns(documents(spark, rows)), labels).collect()
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[9001] == dict(scores)[9002]


@pytest.mark.parametrize("classify", [scores_of_quality, scores_of_toxicity])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, classify):
    docs = documents(spark, [(1, generate_text(50, 1)), (2, junk(2)), (3, None)])
    for labels, prior in (([], 0.5), ([(1, 1), (2, 1)], 0.75)):
        scores = [
            row.score for row in classify(docs, make_labels_df(spark, labels)).collect()
        ]
        assert scores == pytest.approx([prior] * 3)
    assert (
        classify(documents(spark, []), make_labels_df(spark, [(1, 1)])).collect() == []
    )


@pytest.mark.parametrize(
    ("report", "column", "folds", "held_out"),
    [
        (reports.quality_scores, "quality", 3, 1),
        (reports.toxicity_scores, "toxic", 5, 0),
    ],
)
def test_per_class_recall_on_held_out_documents(
    spark, sample_dir, report, column, folds, held_out
):
    labels = read_as_stored(spark, sample_dir, "labels")
    results = report(spark, sample_dir).join(labels, "doc_id", "left").toPandas()
    assert len(results) == read_as_stored(spark, sample_dir, "documents").count()
    assert all(
        results.held_out
        == [zlib.crc32(b"%d" % n) % folds == held_out for n in results.doc_id]
    )
    for label in (0, 1):
        assert (
            results[results.held_out & (results[column] == label)].predicted == label
        ).mean() >= 0.95
