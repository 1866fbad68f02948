"""Data lake layout: the folders for each pipeline stage of a dataset under one storage root."""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hailmill.periods import DEFAULT_DATASET, Month
from hailmill.schema import CLEAN_SCHEMA, PARTITION_KEYS, REJECTED_SCHEMA, ColumnTypes
from hailmill.shapes import QUALITY_DOCUMENT_SCHEMA
from hailmill.sources.documents import AnalysisFolder, DocumentStore
from hailmill.sources.provenance import ProvenanceStore
from hailmill.sources.storage import Storage
from hailmill.sources.tables import SchemaEvolvingTable

RAW_FOLDER = "raw-data"


@dataclass(frozen=True)
class Lake:
    """One dataset under ``root``, which can be any path or URI accessible to Spark."""

    spark: SparkSession
    root: str
    dataset: str = DEFAULT_DATASET

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", self.dataset):
            raise ValueError(
                f"a dataset name must be a plain word, not {self.dataset!r}"
            )

    @cached_property
    def storage(self) -> Storage:
        """The file system backing the lake."""
        return Storage(self.spark, self.root)

    @property
    def raw_folder(self) -> str:
        """The folder containing the unmodified monthly source files."""
        return f"{self.root}/{RAW_FOLDER}/{self.dataset}"

    @cached_property
    def analysis(self) -> AnalysisFolder:
        """The folder containing the analysis documents that the dashboard reads."""
        return AnalysisFolder(
            self.spark, f"{self.root}/analysis-results/{self.dataset}"
        )

    def raw_file(self, month: Month) -> str:
        """Return the path of a month's raw file, which may be a folder of part files."""
        return f"{self.raw_folder}/{month}.parquet"

    @cached_property
    def clean_trips(self) -> SchemaEvolvingTable:
        """The clean trips table, partitioned by source file year and month."""
        return self._monthly_table("processed-data/cleaned", CLEAN_SCHEMA)

    @property
    def compaction_folder(self) -> str:
        """The folder where compaction stages new files and retains the ones it replaced."""
        return self._folder("processed-data/compaction")

    @cached_property
    def rejected_trips(self) -> SchemaEvolvingTable:
        """The table of rows rejected during cleaning, partitioned by source file year and month."""
        return self._monthly_table("processed-data/rejected", REJECTED_SCHEMA)

    @cached_property
    def source_files(self) -> ProvenanceStore:
        """The provenance records linking each month of clean trips to its raw files."""
        return ProvenanceStore(
            self.storage, self._folder("processed-data/source-files")
        )

    @cached_property
    def quality_reports(self) -> DocumentStore:
        """The data quality reports, one for each month published in full."""
        folder = f"{self.root}/processed-data/quality-reports/{self.dataset}"
        return DocumentStore(
            self.spark, folder, "%04d-%02d.json", QUALITY_DOCUMENT_SCHEMA
        )

    @cached_property
    def month_documents(self) -> DocumentStore:
        """The monthly analysis documents."""
        return self.analysis.month_documents

    @cached_property
    def year_documents(self) -> DocumentStore:
        """The yearly analysis documents."""
        return self.analysis.year_documents

    @cached_property
    def index(self) -> DocumentStore:
        """The index document, which lists the yearly summaries."""
        return self.analysis.index

    def stream_folder(self, stream_name: str) -> str:
        """Return the folder for a stream's checkpoints and tables."""
        return self._folder(f"streams/{stream_name}")

    def scan_clean_years(self, years: Iterable[int]) -> DataFrame:
        """Read the clean trips for the given years."""
        return self.clean_trips.read((year,) for year in years)

    def scan_clean_months(self, months: Iterable[Month]) -> DataFrame:
        """Read the clean trips for the given months."""
        return self.clean_trips.read(months)

    def _folder(self, prefix: str) -> str:
        return f"{self.root}/{prefix}/dataset={self.dataset}"

    def _monthly_table(self, prefix: str, schema: ColumnTypes) -> SchemaEvolvingTable:
        return SchemaEvolvingTable(
            self.spark, self._folder(prefix), schema, PARTITION_KEYS
        )
