"""Process the expected monthly files in resumable batches.

An external tool downloads the files. This job reads that tool's attempt log and the storage
listing, and records the outcome of each expected file.
"""

import logging
from collections import Counter
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hailmill.operators.landing import (
    MIN_FILE_BYTES,
    audit_landing_files,
    with_landing_outcome,
    build_partition_manifest,
)
from hailmill.periods import DEFAULT_DATASET, DEFAULT_YEARS
from hailmill.schema import PARTITION_SCHEMA
from hailmill.sources.scratch import materialise
from hailmill.sources.tables import PartitionedTable

log = logging.getLogger(__name__)

OUTCOMES = ("ok", "skipped", "not_found", "failed")

_LOG_TYPES = {
    "dataset": "string",
    **PARTITION_SCHEMA,
    "path": "string",
    "job_index": "int",
    "batch_no": "int",
    "outcome": "string",
}


@dataclass(frozen=True)
class BatchReport:
    """Outcome counts for one batch and the start index of the next."""

    batch_no: int
    first_index: int
    next_index: int
    total_jobs: int
    outcomes: dict[str, int]

    @property
    def completed(self) -> bool:
        """Whether this was the last batch."""
        return self.next_index >= self.total_jobs


@dataclass(frozen=True)
class LandingJob:
    """A resumable pass over the files of ``datasets`` and ``years``, logged under ``root``.

    Each file selection has its own log, as does a pass with ``force``, which skips no files. A new
    ``name`` starts a fresh pass over the same files from manifest index ``start``.
    """

    spark: SparkSession
    root: str
    datasets: tuple[str, ...] = (DEFAULT_DATASET,)
    years: range = DEFAULT_YEARS
    batch_size: int = 5
    force: bool = False
    min_bytes: int = MIN_FILE_BYTES
    name: str = "first"
    start: int = 0

    def run(
        self,
        listing_df: DataFrame,
        attempts_df: DataFrame,
        max_batches: int | None = None,
    ) -> list[BatchReport]:
        """Process the next ``max_batches`` batches, or all remaining ones by default.

        Each batch's outcomes are saved in a single write and progress is derived from the log, so
        an interruption never loses or repeats a file. Running a completed pass is a no-op.
        """
        if self.batch_size < 1:
            raise ValueError("batch_size must be at least 1")
        manifest_df = build_partition_manifest(self.spark, self.datasets, self.years)
        total_jobs = manifest_df.count()
        offset, first_batch = self._progress()
        starts = range(offset, total_jobs, self.batch_size)[:max_batches]
        if not starts:
            return []

        pending_df = manifest_df.filter(
            f"job_index BETWEEN {offset} AND {starts[-1] + self.batch_size - 1}"
        )
        audit_df = audit_landing_files(
            pending_df, listing_df, self.min_bytes, self.force
        )
        batch_no_expr = (
            f"int({first_batch} + (job_index - {offset}) div {self.batch_size})"
        )
        outcomes_df = materialise(
            with_landing_outcome(audit_df, attempts_df, self.min_bytes)
            .selectExpr("*", f"{batch_no_expr} AS batch_no")
            .select(*_LOG_TYPES)
            .hint("rebalance", "batch_no")
        )
        count_rows = outcomes_df.groupBy("batch_no", "outcome").count().collect()
        counts = Counter(
            {(batch_no, outcome): count for batch_no, outcome, count in count_rows}
        )

        reports = []
        for batch_no, start in enumerate(starts, first_batch):
            self._log.replace(outcomes_df.filter(f"batch_no = {batch_no}"))
            next_index = min(start + self.batch_size, total_jobs)
            batch_counts = {outcome: counts[batch_no, outcome] for outcome in OUTCOMES}
            reports.append(
                BatchReport(batch_no, start, next_index, total_jobs, batch_counts)
            )
            log.info(
                "files %d to %d of %d: %s",
                start,
                next_index - 1,
                total_jobs,
                batch_counts,
            )
        return reports

    def outcomes(self) -> DataFrame:
        """Return the batch number and outcome of every file processed so far."""
        return self._log.read()

    @cached_property
    def _log(self) -> PartitionedTable:
        selection_key = "_".join([*self.datasets, f"{self.years[0]}-{self.years[-1]}"])
        log_path = f"{self.root}/landing-log/{selection_key}/{self.name}{'-forced' if self.force else ''}"
        return PartitionedTable(self.spark, log_path, _LOG_TYPES, ("batch_no",))

    def _progress(self) -> tuple[int, int]:
        """Return the next file index and the next batch number."""
        partitions = self._log.partitions()
        if not partitions:
            return self.start, 0
        last_batch_df = self._log.read(partitions[-1:])
        return tuple(
            last_batch_df.selectExpr("max(job_index) + 1", "max(batch_no) + 1").first()
        )
