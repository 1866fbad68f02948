"""Synthetic text and document generators for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from hailmill.sources.frames import create_literal_df

DOCUMENT_TYPES = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "row",
    "rank",
    "salt",
    "label",
    "bytes",
    "digest",
    "units",
    "lane",
    "start",
    "gaps",
    "shape",
    "odd.name `x`",
)

_SYLLABLES = (
    "an",
    "be",
    "ço",
    "du",
    "er",
    "fi",
    "go",
    "hü",
    "in",
    "ja",
    "ko",
    "le",
    "mi",
    "st",
)


def words(num_words: int, seed: int) -> list[str]:
    """Generate random words of one to four syllables."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int) -> str:
    """Generate random text made of nine-word sentences."""
    tokens = words(num_words, seed)
    return " ".join(
        " ".join(tokens[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    )


def replace_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in the text."""
    rng, tokens = random.Random(seed), text.split()
    for index in rng.sample(range(len(tokens)), num_replacements):
        tokens[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def table(spark: SparkSession, rows: Iterable[tuple], **column_types: str) -> DataFrame:
    """Create a DataFrame with three partitions from ``rows``."""
    return create_literal_df(spark, rows, column_types).repartition(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    records = [
        (doc_id, text, None, source[0] if source else "web", text and len(text) or None)
        for doc_id, text, *source in rows
    ]
    return table(spark, records, **DOCUMENT_TYPES)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add each of ``CLASHING_COLUMNS``, using the column name as its value."""
    escaped_names = (name.replace("`", "``") for name in CLASHING_COLUMNS)
    return rows.selectExpr(
        "*", *(f"'{n}' AS `{q}`" for n, q in zip(CLASHING_COLUMNS, escaped_names))
    )


def preserves_clashing_columns(rows: list) -> bool:
    """Return whether ``rows`` is non-empty and all ``CLASHING_COLUMNS`` values are unchanged."""
    return bool(rows) and all(
        row[name] == name for row in rows for name in CLASHING_COLUMNS
    )


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering null, empty, blank and long texts, duplicate rows and IDs, and null IDs."""
    return [
        (9001, None, None),
        (9002, "", "web"),
        (9003, " \n\t ", "web"),
        (9004, generate_text(60_000, seed=9004), "books"),
        (9005, "x" * 5_000, "web"),
        (9006, "😀 \u0000 İ ΟΔΟΣ e\u0301 \u00a0 <|endoftext|>", None),
        *[(9007, generate_text(40, seed=9007), "web")] * 2,
        (9007, generate_text(40, seed=9008), "web"),
        (None, generate_text(40, seed=9009), "books"),
        (None, None, None),
    ]
