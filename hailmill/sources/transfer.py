"""Copying one file byte for byte from inside a task, where Hadoop's file systems are out of reach."""

import posixpath
import re
import shutil
import sys
import time
import uuid
from dataclasses import dataclass

from pyarrow.fs import FileSystem, FileType
from pyspark import cloudpickle

_CHUNK_BYTES = 1 << 23

# This module travels with the tasks, so executors need PyArrow but not the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """The Arrow file system and the path for a Hadoop URI."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


@dataclass(frozen=True)
class FileTransfer:
    """A copy counts if it is whole and has ``min_bytes``; otherwise it is tried again."""

    min_bytes: int
    tries: int
    pause_seconds: float

    def fetch(
        self, source: str, target: str, staging: str
    ) -> tuple[str, int, str | None]:
        """``ok``, ``not_found`` or ``failed``, with the number of tries and the last error.

        The copy is made in the folder ``staging``, so a failure leaves ``target`` as it was.
        """
        error = None
        for attempt in range(1, self.tries + 1):
            if error:
                time.sleep(self.pause_seconds)
            try:
                return self._attempt(source, target, staging), attempt, None
            except OSError as failure:
                error = repr(failure)
        return "failed", self.tries, error

    def _attempt(self, source: str, target: str, staging: str) -> str:
        (publisher, origin), (store, destination) = resolve_filesystem(
            source
        ), resolve_filesystem(target)
        offered = publisher.get_file_info(origin)
        if offered.type == FileType.NotFound:
            return "not_found"
        aside = f"{resolve_filesystem(staging)[1]}/{uuid.uuid4().hex}"
        with publisher.open_input_stream(origin) as reader, store.open_output_stream(
            aside
        ) as writer:
            shutil.copyfileobj(reader, writer, _CHUNK_BYTES)
        self._require_whole(store, aside, offered.size)
        store.create_dir(posixpath.dirname(destination))
        _delete_stale_checksum(store, destination)
        store.move(aside, destination)
        self._require_whole(store, destination, offered.size)
        return "ok"

    def _require_whole(self, store: FileSystem, path: str, offered: int) -> None:
        size = store.get_file_info(path).size
        if size != offered or size < self.min_bytes:
            raise OSError(
                f"got {size} of {offered} bytes, and the minimum is {self.min_bytes}"
            )


def _delete_stale_checksum(store: FileSystem, path: str) -> None:
    """On a local disk Hadoop would hold the new file against the checksum of the one it replaces."""
    folder, name = posixpath.split(path)
    checksum = f"{folder}/.{name}.crc"
    if store.get_file_info(checksum).is_file:
        store.open_output_stream(checksum).close()
