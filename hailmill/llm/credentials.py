"""A scan for secrets that asks who else has each one. It uses built-in functions only.

Patterns find candidates. Their values are hashed, and each hash is counted over the whole corpus by
distinct repositories and owners. What many owners hold is an example copied from documentation;
what one owner holds, and looks random, is probably a live credential. No value leaves the scan.

A null text is empty and has no findings. Null owners are together one unknown owner, and null
repositories one repository. Repeated rows are reported and counted once. A null id is an id like
any other, and different texts under one id are told apart by ``text_key``. Other columns are
ignored by the scan and left alone by ``redact``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    regexp_extract_all,
    struct,
    xxhash64,
)

from hailmill.llm.frames import (
    DOC_ID,
    RANK,
    TEXT,
    unwrap_rows,
    with_group_aggregates,
    wrap_rows,
)
from hailmill.llm.spans import (
    DOCUMENT_KEY_COLUMNS,
    DOCUMENT_KEY_EXPRS,
    uncovered_parts_sql,
    uncovered_ranges,
)
from hailmill.sources.scratch import materialise


@dataclass(frozen=True)
class SecretPattern:
    """A kind of candidate. Group 1 is the value, and it ends where the match ends."""

    kind: str
    regex: str
    min_length: int = 1


# Shapes that are worth reporting whoever holds them.
KNOWN_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
    ),
    SecretPattern("access", r"(AKIA[A-Z0-9]{16,})"),
    SecretPattern("hex", r"([0-9a-f]{24,})"),
)

# Any other long token. It is reported only if it looks random and few owners have it.
OPAQUE_PATTERN = SecretPattern("opaque", r"(?<![A-Za-z0-9_+-])([A-Za-z0-9_+-]{20,})")

# What people write where a credential should go.
PLACEHOLDER_WORDS = (
    "example",
    "sample",
    "dummy",
    "changeme",
    "placeholder",
    "your_",
    "xxxx",
)

MASK = "<SECRET>"

_MIN_DISTINCT_CHARS = 5


@dataclass(frozen=True)
class OwnershipConfig:
    """The columns that say where a text lives, and from what spread a value is an example.

    By default each document counts as a repository and each source as an owner.
    """

    repository: str = "doc_id"
    owner: str = "source"
    example_repositories: int = 10
    example_owners: int = 5


def _matches(docs: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    """Every match in order, with the size of the gap before it and facts about its value."""
    per_pattern = [
        struct(
            lit(pattern.kind).alias("kind"),
            lit(pattern.regex).alias("regex"),
            lit(pattern.min_length).alias("min_length"),
            regexp_extract_all("text", lit(pattern.regex), 0).alias("matches"),
        )
        for pattern in (*KNOWN_PATTERNS, OPAQUE_PATTERN)
    ]
    texts = docs.select(
        expr(DOC_ID),
        expr(TEXT).alias("text"),
        xxhash64(ownership.repository).alias("repository"),
        xxhash64(ownership.owner).alias("owner"),
    )
    placeholder = f"lower(value) RLIKE '{'|'.join(PLACEHOLDER_WORDS)}'"
    return (
        texts.select("*", inline(array(*per_pattern)))
        .filter("size(matches) > 0")
        .selectExpr("*", "xxhash64(text) AS text_key", "split(text, regex) AS gaps")
        .selectExpr("*", "posexplode(matches) AS (ordinal, matched)")
        .selectExpr(
            "*", "gaps[ordinal] AS gap", "regexp_extract(matched, regex, 1) AS value"
        )
        .selectExpr(
            "doc_id",
            "text_key",
            "repository",
            "owner",
            "kind",
            "ordinal",
            "length(gap) + length(matched) AS advance",
            "octet_length(gap) + octet_length(matched) AS byte_advance",
            "length(matched) AS match_length",
            "length(value) AS value_length",
            "length(value) >= min_length AS long_enough",
            "value RLIKE '[0-9]' AND value RLIKE '[a-z]' AND value RLIKE '[A-Z]' AS mixed",
            f"size(array_distinct(split(value, ''))) >= {_MIN_DISTINCT_CHARS} AND NOT {placeholder}"
            " AS live_looking",
            "sha2(value, 256) AS value_sha256",
        )
    )


def _find_candidates(docs: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    """The matches that qualify, with positions from a running sum, which is linear in them."""
    scope = "doc_id, text_key, repository, owner, kind"
    running = f"OVER (PARTITION BY {scope} ORDER BY ordinal)"
    return (
        _matches(docs, ownership)
        .distinct()
        .selectExpr(
            "*",
            f"sum(advance) {running} AS end",
            f"sum(byte_advance) {running} AS byte_end",
        )
        .filter(
            f"long_enough AND (kind != '{OPAQUE_PATTERN.kind}' OR mixed AND live_looking)"
        )
    )


def find_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """One row for each finding, with its value's spread over the corpus and a ``verdict``.

    ``start`` and ``end`` enclose the match and ``value_start`` begins its value, all in code points
    with the end exclusive. The verdict is ``example`` if the value is widely copied, else
    ``placeholder`` if it does not look real, else ``live`` with one owner and ``shared`` with more.
    """
    counted = with_group_aggregates(
        materialise(_find_candidates(docs, ownership)),
        ["value_sha256"],
        "count(DISTINCT repository) AS repositories",
        "count(DISTINCT owner) AS owners",
        spread_by="doc_id, ordinal",
    )
    verdict = f"""CASE
        WHEN repositories >= {ownership.example_repositories}
            AND owners >= {ownership.example_owners} THEN 'example'
        WHEN NOT live_looking THEN 'placeholder'
        WHEN owners = 1 THEN 'live'
        ELSE 'shared' END"""
    return counted.selectExpr(
        "doc_id",
        "text_key",
        "owner AS owner_key",
        "kind",
        "end - match_length AS start",
        "end - value_length AS value_start",
        "end",
        "byte_end",
        "value_sha256",
        "repositories",
        "owners",
        f"{verdict} AS verdict",
    ).filter(f"kind != '{OPAQUE_PATTERN.kind}' OR verdict != 'example'")


def redact_secrets(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """``docs`` with the value of every finding but the examples replaced by ``MASK``.

    Values that overlap or touch share one mask. Texts without such findings stay as they are.
    """
    # Values are ASCII, so they have as many bytes as code points.
    values = findings.filter("verdict != 'example'").selectExpr(
        RANK, "text_key", "byte_end - (end - value_start) AS start", "byte_end AS stop"
    )
    joined = (
        wrap_rows(docs, *DOCUMENT_KEY_EXPRS)
        .join(materialise(uncovered_ranges(values)), list(DOCUMENT_KEY_COLUMNS), "left")
        .selectExpr(
            "*", "if(gaps IS NULL, NULL, binary(make_valid_utf8(row.text))) AS bytes"
        )
    )
    text = expr(
        f"if(gaps IS NULL, row.text, concat_ws('{MASK}', {uncovered_parts_sql('bytes')}))"
    )
    return unwrap_rows(joined.select(col("row").withField("text", text).alias("row")))
