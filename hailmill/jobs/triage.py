"""Validate raw files, publish the valid ones and report a failure reason for the rest."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from hailmill.errors import SPARK_ERRORS, summarise_error, has_error_condition
from hailmill.jobs.isolation import run_isolating_failures
from hailmill.operators.layouts import find_missing_required_columns, cast_known_columns
from hailmill.periods import Month
from hailmill.schema import ColumnTypes
from hailmill.sources.frames import create_empty_df
from hailmill.sources.lake import Lake
from hailmill.sources.raw_files import inspect_files, scan_raw_files

PublishFn = Callable[[list[DataFrame], list[Month]], None]
"""Writes the given months' raw rows, one DataFrame per schema. Writes nothing if a read fails."""


class FileFailure(NamedTuple):
    """A file's failure type (``unreadable``, ``missing_column`` or ``job_error``) and message."""

    failure: str
    error: str


def publish_valid_files(
    lake: Lake, part_files: Mapping[str, Sequence[str]], publish: PublishFn
) -> dict[str, FileFailure]:
    """Publish the valid files and return the failures by name.

    ``part_files`` maps each file or folder name to its part files. Footers are validated first,
    then all valid files are processed in one Spark job. Files that fail only when their rows are
    read are also isolated.
    """
    names_by_schema, failures = defaultdict(list), {}
    for name, (schema, error) in sorted(inspect_files(lake, part_files).items()):
        if schema is None:
            failures[name] = FileFailure("unreadable", error)
        else:
            names_by_schema[tuple(schema.items())].append(name)
    for schema, names in names_by_schema.items():
        if schema_failure := _validate_layout(lake, dict(schema)):
            failures |= dict.fromkeys(names, schema_failure)

    def publish_batch(batch: Sequence[str]) -> None:
        dfs = [
            cast_known_columns(scan_raw_files(lake, files, dict(schema)))
            for schema, names in names_by_schema.items()
            if (
                files := [
                    part
                    for name in sorted({*names} & {*batch})
                    for part in part_files[name]
                ]
            )
        ]
        publish(dfs, sorted(set(map(Month.parse, batch))))

    valid_names = sorted(part_files.keys() - failures.keys())
    for name, error in run_isolating_failures(
        valid_names, publish_batch, f"/{lake.dataset}/{{}}".format
    ).items():
        reason = (
            "unreadable"
            if has_error_condition(error, "FAILED_READ_FILE")
            else "job_error"
        )
        failures[name] = FileFailure(reason, summarise_error(error))
    return failures


def _validate_layout(lake: Lake, schema: ColumnTypes) -> FileFailure | None:
    if missing_columns := find_missing_required_columns(schema):
        return FileFailure(
            "missing_column", f"the file lacks {', '.join(missing_columns)}"
        )
    try:
        cast_known_columns(create_empty_df(lake.spark, schema))
    except SPARK_ERRORS as error:
        return FileFailure("job_error", summarise_error(error))
    return None
