"""Reports on the ingestion of monthly files."""

from pyspark.sql import DataFrame, SparkSession

from hailmill.jobs.landing import LandingJob
from hailmill.operators import landing
from hailmill.plans.sql_parts import EXPECTED_MONTHS, FILE_QUALITY, TRIPS
from hailmill.plans.starts import load_raw_trips
from hailmill.sources.inputs import read_table
from hailmill.sources.scratch import create_scratch_folder


def landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the expected files with the storage listing to find pending downloads."""
    listing = read_table(spark, data_dir, "landing_files")
    return landing.audit_landing_files(
        landing.build_partition_manifest(spark), listing
    ).drop("job_index")


LANDING_AUDIT_SQL = f"""
SELECT 'fhvhv' AS dataset, year, month, path, size_bytes,
    CASE WHEN file_path IS NULL THEN 'missing'
        WHEN size_bytes < 1000000 THEN 'too_small' ELSE 'valid' END AS status,
    status <> 'valid' AS pending
FROM (
    SELECT *, printf('raw-data/fhvhv/%d/%02d.parquet', year, month) AS path FROM {EXPECTED_MONTHS}
)
LEFT JOIN landing_files ON file_path = path
"""


def land_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full landing job and return the logged batch and outcome of each expected file."""
    job = LandingJob(spark, create_scratch_folder(spark))
    listing = read_table(spark, data_dir, "landing_files")
    job.run(listing, read_table(spark, data_dir, "download_attempts"))
    return job.outcomes()


LAND_MONTHLY_FILES_SQL = f"""
WITH tries AS (
    SELECT dataset, file_year AS year, file_month AS month,
        min(attempt_no) FILTER (http_status < 400 AND size_bytes >= 1000000) AS first_ok,
        min(attempt_no) FILTER (http_status = 404) AS first_not_found
    FROM download_attempts WHERE attempt_no IN (1, 2, 3) GROUP BY ALL
)
SELECT dataset, year, month, path, (year - 2021) * 12 + month - 1 AS job_index,
    job_index // 5 AS batch_no,
    CASE WHEN NOT pending THEN 'skipped' WHEN first_ok <= coalesce(first_not_found, 3) THEN 'ok'
        WHEN first_not_found IS NOT NULL THEN 'not_found' ELSE 'failed' END AS outcome
FROM ({LANDING_AUDIT_SQL}) LEFT JOIN tries USING (dataset, year, month)
"""


def run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize months by status for the landing and cleaning stages."""
    cleaning_statuses = landing.get_cleaning_statuses(
        landing.build_partition_manifest(spark), load_raw_trips(spark, data_dir)
    )
    return landing.summarize_run_status(
        {"landing": landing_audit(spark, data_dir), "cleaning": cleaning_statuses}
    )


RUN_STATUS_SQL = f"""
WITH statuses AS (
    SELECT 'landing' AS stage, year, month, status FROM ({LANDING_AUDIT_SQL})
    UNION ALL
    SELECT 'cleaning', year, month, if(original_records > 0, 'success', 'failed')
    FROM {EXPECTED_MONTHS} LEFT JOIN {FILE_QUALITY} USING (year, month)
)
SELECT stage, status, CAST(count(*) AS INT) AS month_count, 60 AS total_months,
    string_agg(printf('%d/%02d', year, month), ', ' ORDER BY year, month) AS months,
    count(*) = 60 AND status IN ('valid', 'success') AS stage_complete
FROM statuses GROUP BY stage, status
"""


def month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly file validity, row counts and day coverage to find missing or partial months."""
    return landing.compute_month_coverage(
        landing_audit(spark, data_dir), load_raw_trips(spark, data_dir)
    )


MONTH_COVERAGE_SQL = f"""
WITH covered AS (
    SELECT year, month, count(DISTINCT pickup_date) AS dates
    FROM {TRIPS} WHERE year(pickup_date) = year AND month(pickup_date) = month GROUP BY ALL
)
SELECT year, month, status = 'valid' AS file_valid, coalesce(original_records, 0) AS raw_records,
    coalesce(clean_records, 0) AS clean_records, CAST(coalesce(dates, 0) AS INT) AS days_covered,
    CAST(day(last_day(make_date(year, month, 1))) - days_covered AS INT) AS days_missing
FROM ({LANDING_AUDIT_SQL})
LEFT JOIN {FILE_QUALITY} USING (year, month) LEFT JOIN covered USING (year, month)
"""
