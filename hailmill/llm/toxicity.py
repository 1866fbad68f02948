"""Toxicity classifier that applies a softmax to the mean embedding of a text's character n-grams.

Each word is a bag of n-grams, so an unseen misspelling still shares most of its embeddings with
the original word. The embeddings and softmax layer are trained jointly. Only n-grams that are far
more common in toxic examples get an embedding; the others count as zero in the mean. Otherwise,
noise from thousands of non-toxic words would mask a single insult in a long text.

Null text is treated as empty, and a text with no in-vocabulary n-grams gets the softmax of the bias.
Duplicate rows get the same score. Labels other than 0 and 1, and labels without an id, are ignored.
If either class has no examples, every text gets the smoothed fraction of toxic examples, which is
0.5 for an empty training set. Other columns are ignored.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, desc, expr

from hailmill.llm import arrays
from hailmill.llm.frames import DOC_ID, TEXT, aggregate
from hailmill.sources.scratch import materialise

GRAM_SIZES = (3, 4, 5)

_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»“”„‘’…"
_SLICE_BYTES = 1 << 21
_ADAM_DECAYS = (0.9, 0.99)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and size limits.

    ``max_examples`` caps the labelled rows used. ``max_entries`` caps their total number of distinct
    in-vocabulary n-grams, which bounds the data collected to the driver. ``max_grams`` caps the
    vocabulary size. To get an embedding, an n-gram must be ``min_lift`` times as common in toxic
    examples as in non-toxic ones, and reach a G statistic of ``min_evidence``.
    """

    max_examples: int = 20_000
    max_entries: int = 4_000_000
    max_grams: int = 20_000
    min_lift: float = 8.0
    min_evidence: float = 20.0
    dimensions: int = 16
    steps: int = 400
    learning_rate: float = 0.3
    seed: int = 0


class NgramBags(NamedTuple):
    """Sparse COO matrix of each in-vocabulary n-gram's frequency among all n-grams of a text."""

    text: np.ndarray
    gram: np.ndarray
    share: np.ndarray


class _Subwords:
    """The distinct words in a batch of texts, with their per-text counts and n-gram hashes."""

    def __init__(self, texts: pa.Array):
        words, offsets = arrays.split_words(texts)
        encoded = pc.dictionary_encode(words)
        self.distinct = len(encoded.dictionary)
        pair_keys = arrays.owners(offsets) << 32 | encoded.indices.to_numpy()
        pair_keys, self.uses = np.unique(pair_keys, return_counts=True)
        self.text = pair_keys >> 32
        self.word = pair_keys & 0xFFFFFFFF

        trimmed = pc.utf8_trim(encoded.dictionary, _PUNCTUATION).cast(pa.string())
        padded = pc.binary_join_element_wise("<", trimmed, ">", "")
        data, _ = arrays.to_byte_buffer(padded)
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        word_offsets = arrays.lengths_to_offsets(pc.utf8_length(padded).to_numpy())
        word_ids = arrays.owners(word_offsets)
        remaining_chars = word_offsets[1:][word_ids] - np.arange(len(word_ids))
        starts, size_indices = np.nonzero(
            remaining_chars[:, None] >= np.array(GRAM_SIZES)
        )
        ends = starts + np.array(GRAM_SIZES)[size_indices]
        self.grams = arrays.hash_ranges(
            data, char_offsets[starts], char_offsets[ends]
        ).view(np.int64)
        self.gram_word = word_ids[starts]


def _lookup_ngrams(
    vocabulary: np.ndarray, ngrams: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return match indices into ``ngrams`` and the sorted vocabulary, using a cheap bitmap prefilter."""
    bitmap = np.zeros(1 << 20, bool)
    bitmap[vocabulary & len(bitmap) - 1] = True
    candidates = np.flatnonzero(bitmap[ngrams & len(bitmap) - 1])
    vocab_indices = np.minimum(
        np.searchsorted(vocabulary, ngrams[candidates]), len(vocabulary) - 1
    )
    found = vocabulary[vocab_indices] == ngrams[candidates]
    return candidates[found], vocab_indices[found]


def subword_bags(texts: pa.Array, vocabulary: np.ndarray) -> NgramBags:
    """Return the bag of in-vocabulary n-grams for each text, ordered by text index."""
    subwords = _Subwords(texts)
    ngrams_per_word = np.bincount(subwords.gram_word, minlength=subwords.distinct)
    totals = np.bincount(
        subwords.text, subwords.uses * ngrams_per_word[subwords.word], len(texts)
    )
    matches, vocab_indices = _lookup_ngrams(vocabulary, subwords.grams)
    matches_per_word = np.bincount(
        subwords.gram_word[matches], minlength=subwords.distinct
    )
    repeats = matches_per_word[subwords.word]
    ngram_ids = vocab_indices[
        arrays.expand_ranges(
            arrays.lengths_to_offsets(matches_per_word)[subwords.word], repeats
        )
    ]
    pair_keys, pair_indices = np.unique(
        np.repeat(subwords.text, repeats) << 32 | ngram_ids, return_inverse=True
    )
    counts = np.bincount(
        pair_indices, np.repeat(subwords.uses, repeats), len(pair_keys)
    )
    return NgramBags(
        pair_keys >> 32, pair_keys & 0xFFFFFFFF, counts / totals[pair_keys >> 32]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted n-gram hashes, their embeddings, and a two-class softmax layer (non-toxic, toxic)."""

    vocabulary: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probability(self, bags: NgramBags, texts: int) -> np.ndarray:
        """Return the probability that each text is toxic.

        The layer is linear, so applying it before averaging gives the same logits at lower cost.
        """
        margins = self.vectors @ (self.weights[:, 1] - self.weights[:, 0])
        mean_margins = np.bincount(bags.text, bags.share * margins[bags.gram], texts)
        return arrays.logistic(mean_margins + self.bias[1] - self.bias[0])

    def score(self) -> Column:
        """Return a column expression for the toxicity probability of ``text``."""

        @arrow_udf("double")
        def predict_toxicity(texts: pa.Array) -> pa.Array:
            scores = [
                self.probability(subword_bags(chunk, self.vocabulary), len(chunk))
                for chunk in arrays.iter_slices(texts, _SLICE_BYTES)
            ]
            return pa.array(np.concatenate(scores))

        return predict_toxicity(expr(TEXT))


def train(
    vocabulary: np.ndarray, bags: NgramBags, labels: np.ndarray, config: TrainingConfig
) -> ToxicityModel:
    """Minimise cross-entropy jointly over the embeddings, weights and bias with full-batch Adam."""
    rng = np.random.default_rng(config.seed)
    model = ToxicityModel(
        vocabulary,
        vectors=rng.normal(
            0, 1 / config.dimensions, (len(vocabulary), config.dimensions)
        ),
        weights=rng.normal(0, 1, (config.dimensions, 2)),
        bias=np.log(np.bincount(labels, minlength=2) + 1.0),
    )
    if not len(bags.text):
        return model
    parameters = (model.vectors, model.weights, model.bias)
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    class_signs = np.array([-1.0, 1.0])
    beta1, beta2 = _ADAM_DECAYS
    for step in range(1, config.steps + 1):
        errors = (model.probability(bags, len(labels)) - labels) / len(labels)
        margin_grads = np.bincount(
            bags.gram, bags.share * errors[bags.text], len(vocabulary)
        )
        logit_grads = np.outer(margin_grads, class_signs)
        gradients = (
            logit_grads @ model.weights.T,
            model.vectors.T @ logit_grads,
            errors.sum() * class_signs,
        )
        step_size = config.learning_rate * np.sqrt(1 - beta2**step) / (1 - beta1**step)
        for param, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            first_moment += (1 - beta1) * (gradient - first_moment)
            second_moment += (1 - beta2) * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-12)
    return model


def gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams by class, counting each distinct word once per text."""
    for batch in batches:
        texts = batch["text"]
        labels = batch["label"].to_numpy()
        for start, end in arrays.iter_slice_bounds(
            arrays.to_byte_buffer(texts)[1], _SLICE_BYTES
        ):
            subwords = _Subwords(texts[start:end])
            ngrams, ngram_ids = np.unique(subwords.grams, return_inverse=True)
            counts = {"gram": ngrams}
            for label, name in enumerate(("harmless", "toxic")):
                class_mask = labels[start:end][subwords.text] == label
                word_counts = np.bincount(
                    subwords.word[class_mask], minlength=subwords.distinct
                )
                counts[name] = np.bincount(
                    ngram_ids, word_counts[subwords.gram_word]
                ).astype(np.int64)
            yield pa.record_batch(counts)


def _select_toxic_ngrams(examples: DataFrame, config: TrainingConfig) -> np.ndarray:
    """Select the n-grams over-represented in toxic examples, by lift and G-test."""
    partial_counts = examples.mapInArrow(
        gram_counts, "gram bigint, harmless bigint, toxic bigint"
    )
    sum_exprs = ("sum(harmless) AS harmless", "sum(toxic) AS toxic")
    counts = materialise(aggregate(partial_counts, ["gram"], *sum_exprs))
    harmless_total, toxic_total = counts.selectExpr(*sum_exprs).first()
    if not harmless_total or not toxic_total:
        return np.zeros(0, np.int64)
    expected = f"((harmless + toxic) * {toxic_total / (harmless_total + toxic_total)}D)"
    g_statistic = f"""2 * toxic * ln(toxic / {expected})
        + 2 * coalesce(harmless * ln(harmless / (harmless + toxic - {expected})), 0)"""
    top_ngrams = (
        counts.filter(
            f"toxic > harmless * {config.min_lift * toxic_total / harmless_total}D"
        )
        .selectExpr("gram", f"{g_statistic} AS evidence")
        .filter(f"evidence >= {config.min_evidence}")
        .orderBy(desc("evidence"), "gram")
        .limit(config.max_grams)
    )
    return np.sort(np.array([row.gram for row in top_ngrams.collect()], np.int64))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample up to ``max_examples`` labelled texts, using only ids to avoid shuffling the text."""
    texts = docs.selectExpr(DOC_ID, f"{TEXT} AS text")
    sampled_labels = (
        labels.filter("label IN (0, 1)")
        .selectExpr(
            DOC_ID, "int(label) AS label", f"xxhash64(doc_id, {config.seed}) AS lot"
        )
        .join(texts.select("doc_id"), "doc_id")
        .orderBy("lot", "label")
        .limit(config.max_examples)
        .distinct()
    )
    return materialise(texts.join(broadcast(sampled_labels), "doc_id").drop("doc_id"))


def _collect_bags(
    examples: DataFrame, vocabulary: np.ndarray, config: TrainingConfig
) -> tuple[NgramBags, np.ndarray]:
    """Collect the n-gram bags and labels of as many examples as ``max_entries`` allows."""

    @arrow_udf("array<struct<gram: bigint, share: double>>")
    def build_bags(texts: pa.Array) -> pa.Array:
        bag_lists = []
        for chunk in arrays.iter_slices(texts, _SLICE_BYTES):
            bags = subword_bags(chunk, vocabulary)
            offsets = np.searchsorted(bags.text, np.arange(len(chunk) + 1)).astype(
                np.int32
            )
            entries = pa.StructArray.from_arrays(
                [bags.gram, bags.share], ["gram", "share"]
            )
            bag_lists.append(pa.ListArray.from_arrays(offsets, entries))
        return pa.concat_arrays(bag_lists)

    features = materialise(
        examples.select("lot", "label", build_bags("text").alias("bag"))
    )
    sizes = (
        aggregate(features, ["lot"], "sum(size(bag)) AS size").toArrow().sort_by("lot")
    )
    over_limit_keys = sizes["lot"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) > config.max_entries
    ]
    if len(over_limit_keys):
        features = features.filter(col("lot") < int(over_limit_keys[0]))
    table = features.toArrow().sort_by("lot")
    bag_lists = table["bag"].combine_chunks()
    ngram_ids, frequencies = (
        column.to_numpy() for column in bag_lists.flatten().flatten()
    )
    return (
        NgramBags(arrays.owners(bag_lists.offsets.to_numpy()), ngram_ids, frequencies),
        table["label"].to_numpy(),
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit on a bounded sample of ``docs`` with a ``(doc_id, label)`` row in ``labels``; 1 is toxic."""
    examples = _sample_examples(docs, labels, config)
    vocabulary = _select_toxic_ngrams(examples, config)
    return train(vocabulary, *_collect_bags(examples, vocabulary, config), config)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each row, scoring its full text without a shuffle."""
    return docs.select(expr(DOC_ID), model.score().alias("score"))
