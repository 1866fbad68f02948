"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory and ``docs`` is
the output of the previous stage. All but the last return the columns of ``docs``. Handling of nulls,
empty texts and duplicate rows is documented in each stage's operator module. Extra columns pass
through unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from hailmill.llm import credentials, mixing, near_duplicates, quality, reports
from hailmill.sources.inputs import read_as_stored
from hailmill.sources.scratch import materialise


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all if there are no training labels."""
    labels = reports.load_training_labels(
        spark, sf_dir, "quality", reports.QUALITY_HELD_OUT
    )
    return quality.filter_by_quality(
        docs, quality.fit_quality(quality.document_statistics(docs), labels)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets, except widely copied example values, and recompute ``n_chars``."""
    redacted_df = credentials.redact_secrets(docs, credentials.find_secrets(docs))
    return redacted_df.withColumn("n_chars", expr("bigint(coalesce(length(text), 0))"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and put the documents in training order."""
    return mixing.mix_sources(docs, mixing.compute_damped_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    return reports.pack_documents(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each result as Parquet."""
    docs = read_as_stored(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
