"""Provenance tracking: the raw files used to build each month of the clean table."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from hailmill.periods import Month
from hailmill.sources.storage import Storage


class RawFile(NamedTuple):
    """One version of a monthly file or part file. ``name`` is its path relative to the raw folder."""

    name: str
    size_bytes: int
    modified_ms: int

    @property
    def month(self) -> Month:
        """The month that the file belongs to."""
        return Month.parse(self.name)


ProvenanceRecord = Mapping[RawFile, str | None]
"""Maps each of a month's processed files to its error, or to ``None`` if it was published."""


@dataclass(frozen=True)
class ProvenanceStore:
    """Stores one provenance record per month, shared by the cleaning job and the ingest stream.

    Writers invalidate the record, update the trips and then write the new record. This keeps records
    consistent with the table. A month without a record must be rebuilt from its raw files.
    """

    storage: Storage
    folder: str

    def read(self, month: Month) -> ProvenanceRecord:
        """Return the month's record, or an empty one if it is missing, invalidated or partially written."""
        try:
            entries = json.loads(self.storage.read_text(self._path(month)))
        except json.JSONDecodeError:
            return {}
        return {RawFile(**entry["file"]): entry["error"] for entry in entries}

    def write(self, month: Month, record: ProvenanceRecord) -> None:
        """Overwrite the month's record."""
        entries = [
            {"file": file._asdict(), "error": error} for file, error in record.items()
        ]
        self.storage.write_text(self._path(month), json.dumps(entries, indent=2))

    def void(self, month: Month) -> None:
        """Invalidate the month's record, if it exists, by clearing its entries."""
        if self.storage.exists(self._path(month)):
            self.write(month, {})

    def _path(self, month: Month) -> str:
        return f"{self.folder}/{month.year:04d}-{month.month:02d}.json"
