"""Text quality classifier using regularised quadratic discriminant analysis on document statistics.

Each class is a Gaussian with its own covariance, since high-quality prose varies much less than
low-quality text. Shrinkage is applied to the covariances because a class often has zero variance in
some feature. Fitting needs only sums, so it uses every labelled row.

Null texts are treated as empty, and empty texts are scored normally. Duplicate rows get the same
score and each count in the fit, while duplicate labels count once. Labels other than 0 and 1, and
labels with a null id, are ignored. If either class has no examples, every score is the smoothed
fraction of positive examples, or 0.5 if there are no examples at all. Other columns do not affect
the score.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from hailmill.llm import arrays
from hailmill.llm.frames import DOC_ID, TEXT, aggregate
from hailmill.sources.scratch import materialise

STATISTICS = (
    "words",
    "word_length",
    "capitals",
    "digits",
    "sentence_marks",
    "symbols",
    "short_words",
    "distinct_words",
    "doubled_words",
    "repeated_pairs",
)

_LETTER, _CAPITAL, _DIGIT, _SENTENCE_MARK, _SYMBOL, _SPACE = _KINDS = range(6)
_SENTENCE_MARKS = ".,;:?'\"’。、，"
_SHORT_WORD_LENGTH = 3
_MIN_VARIANCE = 1e-4


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _CAPITAL if category == "Lu" else _LETTER
    if category[0] == "N":
        return _DIGIT
    if character.isspace():
        return _SPACE
    return _SENTENCE_MARK if character in _SENTENCE_MARKS else _SYMBOL


def _character_counts(texts: pa.Array) -> np.ndarray:
    """Return a count matrix with one row per text and one column per character class."""
    joined = arrays.to_byte_buffer(texts)[0].tobytes().decode()
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.intp)
    class_lookup = np.bincount(code_points)
    present = np.flatnonzero(class_lookup)
    class_lookup[present] = [
        _classify_character(chr(code_point)) for code_point in present
    ]
    size = len(texts) * len(_KINDS)
    row_offsets = np.repeat(
        np.arange(0, size, len(_KINDS)), pc.utf8_length(texts).to_numpy()
    )
    return np.bincount(row_offsets + class_lookup[code_points], minlength=size).reshape(
        len(texts), -1
    )


def _distinct_counts(
    hashes: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> np.ndarray:
    index_bits = np.uint64(num_texts.bit_length())
    keys = np.sort(hashes << index_bits | text_indices.astype(np.uint64))
    distinct = keys[arrays.find_run_starts(keys)] & (
        (np.uint64(1) << index_bits) - np.uint64(1)
    )
    return np.bincount(distinct.astype(np.intp), minlength=num_texts)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute the ``STATISTICS`` features for each text.

    Sizes are log-transformed, and proportions use the arcsine square root transform.
    """
    num_texts = len(texts)
    char_counts = _character_counts(texts)
    non_space_counts = char_counts[:, :_SPACE].sum(axis=1)
    words, offsets = arrays.split_words(texts)
    word_counts = np.diff(offsets)
    text_indices = arrays.owners(offsets)
    hashes = arrays.hash_words(words)
    bigram_starts = np.flatnonzero(text_indices[:-1] == text_indices[1:])
    bigrams = arrays.mix64(hashes[bigram_starts]) + hashes[bigram_starts + 1]
    repeated_bigrams = np.maximum(word_counts - 1, 0) - _distinct_counts(
        bigrams, text_indices[bigram_starts], num_texts
    )
    doubled_word_starts = bigram_starts[
        hashes[bigram_starts] == hashes[bigram_starts + 1]
    ]
    is_short = pc.utf8_length(words).to_numpy() <= _SHORT_WORD_LENGTH

    def transform_ratio(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(counts / np.maximum(totals, 1)))

    return np.column_stack(
        [
            np.log1p(word_counts),
            np.log1p(non_space_counts / np.maximum(word_counts, 1)),
            *(
                transform_ratio(char_counts[:, kind], non_space_counts)
                for kind in range(_CAPITAL, _SPACE)
            ),
            transform_ratio(
                np.bincount(text_indices[is_short], minlength=num_texts), word_counts
            ),
            transform_ratio(
                _distinct_counts(hashes, text_indices, num_texts), word_counts
            ),
            transform_ratio(
                np.bincount(text_indices[doubled_word_starts], minlength=num_texts),
                word_counts,
            ),
            transform_ratio(repeated_bigrams, word_counts),
        ]
    )


def _statistics_column() -> Column:
    @arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        values = np.concatenate(
            [text_statistics(chunk) for chunk in arrays.iter_slices(texts)]
        )
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(STATISTICS)
        return pa.ListArray.from_arrays(offsets, values.ravel())

    return statistics(expr(TEXT))


def _statistics_to_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))


@dataclass(frozen=True)
class Gaussian:
    """Parameters of one class: its prior, its mean and the Cholesky factor of its covariance."""

    prior: float
    mean: np.ndarray
    factor: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return ``log(prior * density)``, up to a constant shared by all classes."""
        whitened = np.linalg.solve(self.factor, (features - self.mean).T)
        mahalanobis = np.square(whitened).sum(axis=0)
        return np.log(self.prior) - np.log(np.diag(self.factor)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """Binary quality classifier. Cholesky factors are precomputed and serialised with the model."""

    junk: Gaussian
    good: Gaussian

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability that each feature row comes from a high-quality text."""
        return arrays.logistic(
            self.good.log_density(features) - self.junk.log_density(features)
        )

    def score(self, statistics: Column | None = None) -> Column:
        """Return ``probability`` as a column, from ``statistics`` if given or else from ``text``."""

        @arrow_udf("double")
        def quality(features: pa.Array) -> pa.Array:
            return pa.array(self.probability(_statistics_to_matrix(features)))

        return quality(_statistics_column() if statistics is None else statistics)


@dataclass(frozen=True)
class Shrinkage:
    """Weights for shrinking a class covariance towards the pooled one, then the overall variances."""

    pooled: float = 0.3
    diagonal: float = 0.1


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and covariance from the summed outer products of rows with a leading 1."""
    averages = moments / max(moments[0, 0], 1)
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)


def model_from_moments(moments: np.ndarray, shrinkage: Shrinkage) -> QualityModel:
    """Build a model from each class's summed outer products of ``(1, *statistics)``."""
    counts = moments[:, 0, 0]
    total_moments = moments.sum(axis=0)
    priors = (counts + 1) / (counts.sum() + 2)
    class_params = [
        _mean_and_covariance(class_moments if counts.all() else total_moments)
        for class_moments in moments
    ]
    pooled = sum(
        prior * covariance for prior, (_, covariance) in zip(priors, class_params)
    )
    variances = np.diag(_mean_and_covariance(total_moments)[1])

    def shrink_covariance(covariance: np.ndarray) -> np.ndarray:
        blended = (1 - shrinkage.pooled) * covariance + shrinkage.pooled * pooled
        ridge = shrinkage.diagonal * variances + _MIN_VARIANCE
        return (1 - shrinkage.diagonal) * blended + np.diag(ridge)

    return QualityModel(
        *(
            Gaussian(prior, mean, np.linalg.cholesky(shrink_covariance(covariance)))
            for prior, (mean, covariance) in zip(priors, class_params)
        )
    )


def _zero_moments() -> np.ndarray:
    return np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))


def _partial_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    moments = _zero_moments()
    for batch in batches:
        rows = np.insert(_statistics_to_matrix(batch["statistics"]), 0, 1.0, axis=1)
        for label, class_moments in enumerate(moments):
            class_rows = rows[batch["label"].to_numpy() == label]
            class_moments += class_rows.T @ class_rows
    yield pa.record_batch({"cell": np.arange(moments.size), "value": moments.ravel()})


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``statistics`` feature array for each row."""
    return docs.select(expr(DOC_ID), _statistics_column().alias("statistics"))


def fit_quality(
    statistics: DataFrame, labels: DataFrame, shrinkage: Shrinkage = Shrinkage()
) -> QualityModel:
    """Fit on ``document_statistics`` joined to ``(doc_id, label)`` rows; label 1 is high quality."""
    valid_labels = labels.filter("label IN (0, 1)").selectExpr(
        DOC_ID, "int(label) AS label"
    )
    examples = statistics.join(valid_labels.distinct(), "doc_id").select(
        "label", "statistics"
    )
    # Materialise first: computing features and moments in one task would need two Python workers,
    # which executors then keep alive.
    partial_sums = materialise(examples).mapInArrow(
        _partial_moments, "cell bigint, value double"
    )
    moments = _zero_moments()
    for cell, value in aggregate(partial_sums, ["cell"], "sum(value)").collect():
        moments.flat[cell] = value
    return model_from_moments(moments, shrinkage)


def score_quality(
    docs: DataFrame, labels: DataFrame, shrinkage: Shrinkage = Shrinkage()
) -> DataFrame:
    """Fit a model and return ``doc_id, score`` for each row, in a single pass over the texts."""
    statistics = materialise(document_statistics(docs))
    model = fit_quality(statistics, labels, shrinkage)
    return statistics.select("doc_id", model.score(col("statistics")).alias("score"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged and without a shuffle."""
    return docs.filter(model.score() >= threshold)
