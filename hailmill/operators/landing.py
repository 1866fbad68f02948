"""Landing zone audits: expected monthly files, their status and their download outcomes.

A ``listing`` has one row per stored file, with ``file_path`` and ``size_bytes``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from hailmill.functions import aliased_columns
from hailmill.functions.clock import PICKUP_MONTH
from hailmill.functions.text import literal
from hailmill.operators.cleaning import DEFAULT_RULES, CleaningRules
from hailmill.operators.layouts import union_by_name
from hailmill.periods import DEFAULT_DATASET, DEFAULT_YEARS
from hailmill.schema import PARTITION_KEYS
from hailmill.sources.lake import RAW_FOLDER

# Anything smaller is an error page or a truncated download.
MIN_FILE_BYTES = 1_000_000
MAX_ATTEMPTS = 3


def build_partition_manifest(
    spark: SparkSession,
    datasets: Sequence[str] = (DEFAULT_DATASET,),
    years: range = DEFAULT_YEARS,
) -> DataFrame:
    """List the expected files, with a ``job_index`` ordered by dataset, year and month."""
    if not datasets or not years:
        raise ValueError("a manifest needs at least one dataset and one year")
    dataset_literals = [literal(dataset) for dataset in dict.fromkeys(datasets)]
    files_per_dataset = 12 * len(years)
    files = spark.range(len(dataset_literals) * files_per_dataset).selectExpr(
        f"get(array({', '.join(dataset_literals)}), CAST(id div {files_per_dataset} AS int)) AS dataset",
        f"CAST({years.start} + {years.step} * (id % {files_per_dataset} div 12) AS int) AS year",
        "CAST(id % 12 + 1 AS int) AS month",
        "CAST(id AS int) AS job_index",
    )
    path_expr = (
        f"format_string('{RAW_FOLDER}/%s/%04d/%02d.parquet', dataset, year, month)"
    )
    return files.select(
        "dataset", *PARTITION_KEYS, *aliased_columns(path=path_expr), "job_index"
    )


def audit_landing_files(
    manifest: DataFrame,
    listing: DataFrame,
    min_bytes: int = MIN_FILE_BYTES,
    force: bool = False,
) -> DataFrame:
    """Mark each expected file ``valid``, ``too_small`` or ``missing``.

    A file is ``pending`` unless it is valid; ``force`` marks every file as pending.
    """
    file_sizes = listing.selectExpr("file_path AS path", "size_bytes")
    status_expr = (
        f"CASE WHEN size_bytes >= {min_bytes:d} THEN 'valid'"
        " WHEN size_bytes IS NULL THEN 'missing' ELSE 'too_small' END"
    )
    return manifest.join(file_sizes, "path", "left").select(
        *manifest.columns,
        "size_bytes",
        *aliased_columns(
            status=status_expr, pending=f"{force} OR {status_expr} != 'valid'"
        ),
    )


def with_landing_outcome(
    audit: DataFrame,
    attempts: DataFrame,
    min_bytes: int = MIN_FILE_BYTES,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Add each file's ``outcome``: ``skipped``, ``ok``, ``not_found`` or ``failed``.

    A pending file takes the outcome of its first terminal attempt: a full-size download or a 404.
    Other errors and truncated downloads are ignored, and a file with no terminal attempt fails.
    """
    outcome_expr = (
        f"CASE WHEN http_status < 400 AND size_bytes >= {min_bytes:d} THEN 'ok'"
        " WHEN http_status = 404 THEN 'not_found' END"
    )
    terminal_outcomes = (
        attempts.select("*", *aliased_columns(verdict=outcome_expr))
        .filter(f"verdict IS NOT NULL AND attempt_no BETWEEN 1 AND {max_attempts:d}")
        .groupBy("dataset", *PARTITION_KEYS)
        .agg(
            *aliased_columns(
                decision="min_by(verdict, struct(attempt_no, verdict != 'ok'))"
            )
        )
    )
    return audit.join(terminal_outcomes, ["dataset", *PARTITION_KEYS], "left").select(
        *audit.columns,
        *aliased_columns(
            outcome="IF(pending, coalesce(decision, 'failed'), 'skipped')"
        ),
    )


def get_cleaning_statuses(manifest: DataFrame, raw: DataFrame) -> DataFrame:
    """Return each expected month's cleaning ``status``: ``success`` if it has any raw rows."""
    loaded_partitions = (
        raw.select(*PARTITION_KEYS).distinct().selectExpr("*", "'success' AS status")
    )
    return (
        manifest.select(*PARTITION_KEYS)
        .join(loaded_partitions, list(PARTITION_KEYS), "left")
        .fillna({"status": "failed"})
    )


def summarize_run_status(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Count and list each stage's months by ``status``, and flag whether the stage is complete."""
    statuses = union_by_name(
        months.selectExpr(f"{literal(stage)} AS stage", *PARTITION_KEYS, "status")
        for stage, months in stages.items()
    )
    label_expr = "format_string('%04d/%02d', year, month)"
    status_counts = statuses.groupBy("stage", "status").agg(
        *aliased_columns(
            month_count="CAST(count(*) AS int)",
            months=f"array_join(sort_array(collect_list({label_expr})), ', ')",
        )
    )
    return status_counts.selectExpr(
        "stage",
        "status",
        "month_count",
        "CAST(sum(month_count) OVER (PARTITION BY stage) AS int) AS total_months",
        "months",
        "min(status IN ('valid', 'success')) OVER (PARTITION BY stage) AS stage_complete",
    )


def compute_month_coverage(
    audit: DataFrame, raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Report each expected file's row counts and how many days of its month have clean trips.

    Days are aggregated into a bitmask, which avoids the extra shuffle of a distinct count.
    """
    in_partition_month = f"year(pickup_datetime) = year AND {PICKUP_MONTH} = month"
    day_bit = f"IF({rules.is_clean} AND {in_partition_month}, shiftleft(1L, day(pickup_datetime)), 0)"
    partition_stats = raw.groupBy(*PARTITION_KEYS).agg(
        *aliased_columns(
            raw_records="count(*)",
            clean_records=f"count_if({rules.is_clean})",
            days_covered=f"bit_count(bit_or({day_bit}))",
        )
    )
    return (
        audit.selectExpr(*PARTITION_KEYS, "status = 'valid' AS file_valid")
        .join(partition_stats, list(PARTITION_KEYS), "left")
        .fillna(0)
        .selectExpr(
            "*",
            "day(last_day(make_date(year, month, 1))) - days_covered AS days_missing",
        )
    )
