"""Filling the raw store from the publisher's folder.

The stored files are the only state, so a run that was stopped is simply run again. Executors make
the copies, one file to a task, and a task that is repeated only stores the same bytes once more.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf

from hailmill.jobs.landing import OUTCOMES
from hailmill.operators.landing import (
    MAX_ATTEMPTS,
    MIN_FILE_BYTES,
    audit_landing_files,
    build_partition_manifest,
)
from hailmill.operators.layouts import union_by_name
from hailmill.periods import DEFAULT_DATASET, DEFAULT_YEARS
from hailmill.schema import PARTITION_KEYS
from hailmill.sources.lake import Lake
from hailmill.sources.raw_files import list_raw_files
from hailmill.sources.scratch import materialise
from hailmill.sources.storage import Storage
from hailmill.sources.transfer import FileTransfer


class SyncReport(NamedTuple):
    """Per-file results (``dataset, year, month, found, outcome, tries, error``) and outcome counts."""

    files: DataFrame
    outcomes: dict[str, int]


def sync_store(
    spark: SparkSession,
    publisher: str,
    root: str,
    datasets: Sequence[str] = (DEFAULT_DATASET,),
    years: range = DEFAULT_YEARS,
    force: bool = False,
    min_bytes: int = MIN_FILE_BYTES,
    pause_seconds: float = 2,
) -> SyncReport:
    """Fetch the monthly files that are missing or undersized in the lake at ``root``.

    ``publisher`` holds single files at the same relative paths as a lake. With ``force``, no file
    is skipped. A failed transfer leaves the stored version intact and does not stop the others.
    """
    storage = Storage(spark, root)
    transfer = FileTransfer(min_bytes, MAX_ATTEMPTS, pause_seconds)
    source_uri = Storage(spark, publisher).uri(publisher)
    target_uri = storage.uri(root)
    manifest_df = build_partition_manifest(spark, datasets, years)
    listing_df = union_by_name(
        list_raw_files(Lake(spark, root, name)) for name in set(datasets)
    )
    audit_df = audit_landing_files(manifest_df, listing_df, min_bytes, force)

    with storage.temporary_folder(f"{root}/_incoming") as staging_dir:
        staging_uri = storage.uri(staging_dir)

        @udf("outcome string, tries int, error string", useArrow=False)
        def fetch(path: str) -> tuple[str, int, str | None]:
            return transfer.fetch(
                f"{source_uri}/{path}", f"{target_uri}/{path}", staging_uri
            )

        pre_sync_df = materialise(audit_df)
        pending_df = pre_sync_df.filter("pending")
        fetched_df = materialise(
            pending_df.repartition(max(1, pending_df.count())).select(
                "path", fetch("path").alias("fetch")
            )
        )
    files_df = pre_sync_df.join(fetched_df, "path", "left").selectExpr(
        "dataset",
        *PARTITION_KEYS,
        "status AS found",
        "coalesce(fetch.outcome, 'skipped') AS outcome",
        "coalesce(fetch.tries, 0) AS tries",
        "fetch.error",
    )
    counts = dict(files_df.groupBy("outcome").count().collect())
    return SyncReport(files_df, dict.fromkeys(OUTCOMES, 0) | counts)
