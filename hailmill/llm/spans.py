"""Cutting byte ranges out of texts, with built-in functions only."""

from pyspark.sql import DataFrame

from hailmill.llm.frames import RANK, TEXT, aggregate

# A span finds its way back to a row by the row's id and the hash of its text.
DOCUMENT_KEY_COLUMNS = ("rank", "text_key")
DOCUMENT_KEY_EXPRS = (RANK, f"xxhash64({TEXT}) AS text_key")


def uncovered_ranges(spans: DataFrame) -> DataFrame:
    """For each document with spans from ``start`` to ``stop``: what they leave.

    ``gaps`` has the range before each maximal covered run, and ``tail`` is where the last run ends.
    """
    earlier = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    covered = (
        f"max(stop) OVER (PARTITION BY rank, text_key ORDER BY start, stop {earlier})"
    )
    gap = "struct(int(coalesce(covered, 0)) AS start, int(start) AS stop)"
    return aggregate(
        spans.selectExpr("*", f"{covered} AS covered"),
        DOCUMENT_KEY_COLUMNS,
        f"sort_array(collect_list(if(covered >= start, NULL, {gap}))) AS gaps",
        "int(max(stop)) AS tail",
    )


def uncovered_parts_sql(binary: str) -> str:
    """SQL for the array of the ``uncovered_ranges`` of a binary column, as strings."""
    part = f"string(substring({binary}, gap.start + 1, gap.stop - gap.start))"
    return f"array_append(transform(gaps, gap -> {part}), string(substring({binary}, tail + 1)))"
