"""Reports that run each corpus operator with production settings on a full table in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession

from hailmill.llm import (
    credentials,
    mixing,
    near_duplicates,
    packing,
    quality,
    repeated_spans,
    search,
    toxicity,
    urls,
)
from hailmill.llm.frames import aggregate
from hailmill.sources.inputs import read_as_stored
from hailmill.sources.scratch import materialise

# Holdout sets: these documents' labels are excluded from training so they can be used for evaluation.
QUALITY_HELD_OUT = "crc32(string(doc_id)) % 3 = 1"
TOXICITY_HELD_OUT = "crc32(string(doc_id)) % 5 = 0"

URL_RULES = (
    urls.Rule("block", "net", "/"),
    urls.Rule("allow", "example.net", "/en/"),
    urls.Rule("block", "example.com", "/de/"),
    urls.Rule("allow", "org", "/fr/"),
)

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1

# Plain documents contribute to the loss on every token and can be split at any position.
DOCUMENT_LIMITS = packing.PackingLimits(
    tokens=2048, segments=64, loss_tokens=2048, max_padding=8
)


def load_training_labels(
    spark: SparkSession, data_dir: str, label_column: str, holdout_expr: str
) -> DataFrame:
    """Load one column of ``labels`` as ``doc_id, label``, excluding held-out documents."""
    labels = read_as_stored(spark, data_dir, "labels").filter(f"NOT ({holdout_expr})")
    return labels.selectExpr("doc_id", f"{label_column} AS label")


def _scores_to_predictions(scores: DataFrame, holdout_expr: str) -> DataFrame:
    prediction_expr = "int(score >= 0.5) AS predicted"
    return scores.selectExpr(
        "doc_id", f"{holdout_expr} AS held_out", "score", prediction_expr
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being good prose, training on two thirds of the labels."""
    docs = read_as_stored(spark, data_dir, "documents")
    labels = load_training_labels(spark, data_dir, "quality", QUALITY_HELD_OUT)
    return _scores_to_predictions(quality.score_quality(docs, labels), QUALITY_HELD_OUT)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being toxic, training on four fifths of the labels."""
    docs = read_as_stored(spark, data_dir, "documents")
    labels = load_training_labels(spark, data_dir, "toxic", TOXICITY_HELD_OUT)
    scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return _scores_to_predictions(scores, TOXICITY_HELD_OUT)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate each document's secrets.

    ``base_sha256`` is a digest of the spans that match known patterns. ``spans`` lists those matches
    plus the value span of every finding, labelled with its verdict.
    """
    docs = read_as_stored(spark, data_dir, "documents")
    kinds = [pattern.kind for pattern in credentials.KNOWN_PATTERNS]
    kind_index_expr = f"array_position(array({', '.join(map(repr, kinds))}), kind)"
    match_expr = f"struct(start, {kind_index_expr} AS place, kind, end)"
    value_expr = f"struct(value_start AS start, {len(kinds) + 1}L AS place, verdict AS kind, end)"
    findings = aggregate(
        credentials.find_secrets(docs),
        ["doc_id"],
        f"collect_set(if({kind_index_expr} > 0, {match_expr}, NULL)) AS matches",
        f"collect_set({value_expr}) AS judged",
    )

    def count_spans_sql(spans_expr: str, kind: str) -> str:
        return f"bigint(size(filter({spans_expr}, s -> s.kind = '{kind}'))) AS n_{kind}"

    def format_spans_sql(spans_expr: str) -> str:
        format_expr = "concat_ws(':', s.kind, s.start, s.end)"
        return (
            f"concat_ws(',', transform(sort_array({spans_expr}), s -> {format_expr}))"
        )

    return (
        docs.select("doc_id")
        .join(findings, "doc_id", "left")
        .selectExpr(
            "doc_id", *(f"coalesce({c}, array()) AS {c}" for c in ("matches", "judged"))
        )
        .selectExpr(
            "doc_id",
            *(count_spans_sql("matches", kind) for kind in kinds),
            f"sha2({format_spans_sql('matches')}, 256) AS base_sha256",
            f"{format_spans_sql('concat(matches, judged)')} AS spans",
            *(
                count_spans_sql("judged", verdict)
                for verdict in ("live", "shared", "example")
            ),
        )
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 20 matches for every twentieth embedding, excluding self-matches."""
    vectors = read_as_stored(spark, data_dir, "embeddings")
    return search.top_k(vectors, vectors.filter("vec_id % 20 = 0"))


NEAREST_VECTORS_SQL = """
    WITH components AS (
        SELECT vec_id, generate_subscripts(embedding, 1) AS place,
            floor(64 * unnest(embedding)::DOUBLE)::BIGINT AS value
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
    ), scores AS (
        SELECT q.vec_id AS query_id, c.vec_id, sum(q.value * c.value)::BIGINT AS score
        FROM components q JOIN components c ON q.place = c.place AND q.vec_id <> c.vec_id
        WHERE q.vec_id % 20 = 0
        GROUP BY ALL
    )
    SELECT query_id,
        (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
        vec_id, score
    FROM scores
    QUALIFY rank <= 20
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to the label statistics of its URL template.

    A page takes the quality label, if any, of the document whose id is at the end of its URL path.
    """
    doc_id_expr = r"try_cast(regexp_extract(url, '^[^?#]*/([0-9]+)[^/?#0-9]*/?(?:[?#]|$)') AS bigint)"
    pages = read_as_stored(spark, data_dir, "pages").selectExpr(
        "page_id", "url", f"{doc_id_expr} doc_id"
    )
    labels = read_as_stored(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality = 0 AS junk"
    )
    labelled_pages = materialise(pages.join(labels, "doc_id", "left"))
    return urls.classify_urls(labelled_pages, URL_RULES, unwanted="junk").drop(
        "url", "doc_id", "junk"
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each segment's position and checksum."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    segments = packing.explode_segments(
        packing.pack_sequences(docs, tokenizer_path, END_ID, DOCUMENT_LIMITS)
    )
    checksum_expr = "crc32(token_ids) AS ids_crc32"
    return segments.selectExpr(
        "doc_id",
        "start",
        "length",
        checksum_expr,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences with little padding and return one row per segment."""
    return pack_documents(read_as_stored(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bytes removed per document when only each 100-byte substring's first occurrence is kept."""
    deduplicated = repeated_spans.remove_repeated_spans(
        read_as_stored(spark, data_dir, "documents")
    )
    digest_expr = "sha2(kept, 256) AS kept_sha256"
    return deduplicated.selectExpr(
        "doc_id", "n_bytes", "n_removed", "n_spans", digest_expr
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in a training order that downweights large sources."""
    docs = read_as_stored(spark, data_dir, "documents").select("doc_id", "source")
    return mixing.schedule_sources(docs, mixing.compute_damped_weights(docs))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return near_duplicates.find_duplicate_clusters(
        read_as_stored(spark, data_dir, "documents")
    )
