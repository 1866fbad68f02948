"""JSON document storage: one pretty-printed file per period, with a stable name for external tools."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hailmill.errors import SPARK_ERRORS, DocumentError, summarise_error
from hailmill.functions.text import literal
from hailmill.schema import PARTITION_KEYS, ColumnTypes, to_ddl
from hailmill.shapes import (
    INDEX_DOCUMENT_SCHEMA,
    MONTH_DOCUMENT_SCHEMA,
    YEAR_DOCUMENT_SCHEMA,
)
from hailmill.sources.frames import create_empty_df
from hailmill.sources.storage import Storage

Period = tuple[int, ...]
"""``(year, month)``, ``(year,)``, or ``()`` for a document that covers all time."""

# Marks a deleted document. It is valid JSON and shorter than any document, so its size identifies it.
_TOMBSTONE = "null"

_WRITE_OPTIONS = {
    "pretty": True,
    "ignoreNullFields": True,
    "compression": "none",
    # The default format truncates to milliseconds, making a delivery look newer than its stored copy.
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def read_documents(
    spark: SparkSession,
    path: str,
    schema: ColumnTypes,
    glob_filter: str = "*",
    skip_broken: bool = False,
) -> DataFrame:
    """Read a JSON file, or the files in a folder that match ``glob_filter``, from any producer.

    Malformed JSON fails the read, or is dropped with ``skip_broken``. It never yields an all-null row.
    """
    reader = spark.read.schema(to_ddl(schema)).options(
        pathGlobFilter=glob_filter, multiLine=True
    )
    return reader.json(path, mode="DROPMALFORMED" if skip_broken else "FAILFAST")


@dataclass(frozen=True)
class DocumentStore:
    """A folder of documents with one schema. ``file_name`` is a printf pattern that takes the period."""

    spark: SparkSession
    folder: str
    file_name: str
    types: ColumnTypes

    def path(self, period: Period = ()) -> str:
        """Return the path of a period's document."""
        return f"{self.folder}/{self.file_name % period}"

    def periods(self) -> list[Period]:
        """List the periods that have a document, in ascending order."""
        pattern = self.file_name.replace("%04d", "[0-9]" * 4).replace(
            "%02d", "[0-9]" * 2
        )
        file_names = self._storage.find(
            self.folder, pattern, skip_sizes=(0, len(_TOMBSTONE))
        )
        return [tuple(map(int, re.findall(r"\d+", name))) for name in file_names]

    def write(self, documents_df: DataFrame, periods: Iterable[Period] = ()) -> None:
        """Write documents with ``timestamp`` set to the current time, overwriting by period.

        Files are staged and then renamed into place, so readers never see a partial document.
        Existing documents in ``periods`` that get no replacement are overwritten with a tombstone
        (JSON ``null``) and treated as missing. Null fields are omitted.
        """
        period_keys = [name for name in PARTITION_KEYS if name in self.types]
        field_exprs = {name: name for name in documents_df.columns} | {
            "timestamp": "localtimestamp()"
        }
        output_df = documents_df.selectExpr(
            *(
                f"{field_exprs[name]} AS {name}"
                for name in self.types
                if name in field_exprs
            ),
            f"format_string({', '.join([literal(self.file_name), *period_keys])}) AS file",
        )
        stale_paths = set(map(self.path, set(periods) & set(self.periods())))
        with self._storage.temporary_folder(f"{self.folder}/_incoming") as staging_dir:
            output_df.write.options(**_WRITE_OPTIONS).partitionBy("file").json(
                staging_dir, mode="append"
            )
            for part_file in self._storage.find(staging_dir, "file=*/part-*"):
                path = f"{self.folder}/{part_file.split('/')[0].removeprefix('file=')}"
                self._storage.move(f"{staging_dir}/{part_file}", path, replace=True)
                stale_paths.discard(path)
        for path in stale_paths:
            self._storage.replace_text(path, _TOMBSTONE)

    def read(
        self, periods: Iterable[Period] | None = None, skip_broken: bool = False
    ) -> DataFrame:
        """Read the documents for ``periods`` (all by default), one row per document."""
        stored_periods = self.periods()
        selected_periods = (
            stored_periods
            if periods is None
            else sorted(set(periods) & set(stored_periods))
        )
        if not selected_periods:
            return create_empty_df(self.spark, self.types)
        file_names = ",".join(self.file_name % period for period in selected_periods)
        return read_documents(
            self.spark, self.folder, self.types, f"{{{file_names}}}", skip_broken
        )

    def load(self, period: Period = (), sections: Sequence[str] = ()) -> DataFrame:
        """Load one document, validating that it exists, is readable and contains ``sections``."""
        path = self.path(period)
        document_df = self.read([period])
        try:
            row = document_df.first()
        except SPARK_ERRORS as error:
            raise DocumentError(
                f"unreadable document at {path}: {summarise_error(error)}"
            ) from error
        if row is None:
            raise DocumentError(f"no document at {path}")
        if missing_sections := [name for name in sections if row[name] is None]:
            raise DocumentError(
                f"the document at {path} lacks {', '.join(missing_sections)}"
            )
        return document_df

    @cached_property
    def _storage(self) -> Storage:
        return Storage(self.spark, self.folder)


class AnalysisFolder:
    """A folder containing ``index.json``, ``by-year`` and optionally ``monthly``."""

    def __init__(self, spark: SparkSession, path: str):
        self.index = DocumentStore(spark, path, "index.json", INDEX_DOCUMENT_SCHEMA)
        self.year_documents = DocumentStore(
            spark, f"{path}/by-year", "%04d_analysis.json", YEAR_DOCUMENT_SCHEMA
        )
        self.month_documents = DocumentStore(
            spark, f"{path}/monthly", "%04d-%02d_analysis.json", MONTH_DOCUMENT_SCHEMA
        )
