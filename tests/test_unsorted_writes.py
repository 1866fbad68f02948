"""Tests that trips are written to monthly partitions without a sort, so tasks need not buffer rows."""

import pytest

from hailmill.plans import reports
from hailmill.sources.tables import SchemaEvolvingTable, PartitionedTable

MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

PUBLISHING_REPORTS = [
    "latest_year_dashboard",
    "month_analysis",
    "publication_check",
    "refresh_changed_years",
    "replace_redelivered_months",
    "write_clean",
    "year_analysis",
]


def capture_first_write_plan(spark, report, data_dir, table_dir, monkeypatch):
    """Return the physical plan for the first trips ``report`` writes, partitioned by year and month."""

    def raise_with_plan(table, df):
        explain_sql = (
            "EXPLAIN INSERT INTO planned SELECT trip_miles, year, month FROM {rows}"
        )
        raise InterruptedError(spark.sql(explain_sql, rows=df).first()[0])

    monkeypatch.setattr(SchemaEvolvingTable, "writer", raise_with_plan)
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS planned (trip_miles double, year int, month int)
        USING parquet PARTITIONED BY (year, month) LOCATION '{table_dir}'"""
    )
    with pytest.raises(InterruptedError, match="WriteFiles") as exc_info:
        report(spark, data_dir)
    return str(exc_info.value)


@pytest.mark.parametrize("name", PUBLISHING_REPORTS)
def test_reports_write_trips_without_sorting(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    assert "Sort" not in capture_first_write_plan(
        spark, reports()[name], awkward_dir, tmp_path, monkeypatch
    )
    # The config must stay set because writes planned concurrently by other threads depend on it.
    assert spark.conf.get(MAX_WRITERS_CONF) == "16"


@pytest.mark.parametrize(
    ("method", "parts"), [("replace", 3), ("replace", 40), ("append", 40)]
)
def test_interleaved_rows_are_written_to_one_file_per_partition(
    spark, tmp_path, method, parts
):
    table = PartitionedTable(
        spark, str(tmp_path), {"id": "bigint", "part": "int"}, ("part",)
    )
    df = spark.range(400, numPartitions=1).selectExpr(
        "id", f"int(id % {parts}) AS part"
    )
    getattr(table, method)(df)
    assert sorted(table.read().collect()) == [(n, n % parts) for n in range(400)]
    assert len(table.read().inputFiles()) == parts
