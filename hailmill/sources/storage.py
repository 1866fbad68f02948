"""File system operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Container
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from hailmill.errors import SPARK_ERRORS

_HADOOP_FS_PACKAGE = "org.apache.hadoop.fs"


class TemporaryFolder:
    """A uniquely named folder that is deleted when the Spark application exits, if not earlier.

    As a context manager, it returns its path and is deleted at the end of the block.
    """

    def __init__(self, fs: JavaObject, path_class: JavaObject, parent: str):
        self.path = f"{parent}/hailmill-{uuid.uuid4().hex}"
        self._files, self._folder = fs, path_class(self.path)
        fs.mkdirs(self._folder)
        fs.deleteOnExit(self._folder)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._files.delete(self._folder, True)
        self._files.cancelDeleteOnExit(self._folder)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_: object) -> None:
        self.remove()


class Storage:
    """Wraps the Hadoop file system for ``location``: a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path = getattr(spark._jvm, f"{_HADOOP_FS_PACKAGE}.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(location).getFileSystem(self._settings)

    def uri(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI, so it resolves the same way on every node."""
        return self._files.makeQualified(self._path(path)).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._files.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        """Return whether ``path`` is a folder. The path must exist."""
        return self._files.getFileStatus(self._path(path)).isDirectory()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def find(
        self, folder: str, pattern: str, skip_sizes: Container[int] = ()
    ) -> list[str]:
        """Return the sorted relative paths that match a glob under ``folder``."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus(self._path(f"{folder}/{pattern}")) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
            if not skip_sizes or match.getLen() not in skip_sizes
        )

    def find_one(self, pattern: str) -> str | None:
        """Return the full path of an arbitrary glob match, or ``None`` if nothing matches."""
        matches = self._files.globStatus(self._path(pattern))
        return matches[0].getPath().toString() if matches else None

    def move(self, source: str, target: str, replace: bool = False) -> None:
        """Move a file or folder. An existing target file is an error unless ``replace`` is set."""
        source_path = self._path(source)
        target_path = self._path(target)
        if not self._files.exists(target_path):
            self._files.mkdirs(target_path.getParent())
            if not self._files.rename(source_path, target_path):
                raise OSError(f"could not move {source} to {target}")
        elif not replace:
            raise FileExistsError(target)
        elif self._settings.get(
            f"fs.AbstractFileSystem.{self._files.getUri().getScheme()}.impl"
        ):
            self._rename_over(source_path, target_path)
        else:
            self._copy_over(source_path, target_path)

    def write_empty_file(self, path: str) -> None:
        """Write an empty file."""
        self._files.create(self._path(path)).close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file in place."""
        with closing(self._files.create(self._path(path))) as stream:
            stream.write(text.encode())

    def replace_text(self, path: str, text: str) -> None:
        """Stage a small text file and rename it into place, so readers never see a partial write."""
        with self.temporary_folder(
            f"{path.rpartition('/')[0]}/_incoming"
        ) as staging_dir:
            self.write_text(f"{staging_dir}/text", text)
            self.move(f"{staging_dir}/text", path, replace=True)

    def read_text(self, path: str) -> str:
        """Read a small text file, returning an empty string if it does not exist."""
        if not self.exists(path):
            return ""
        with closing(self._files.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def parquet_schema(self, path: str) -> tuple[int, str] | None:
        """Return a Parquet file's column count and schema string, or ``None`` if it is unreadable."""
        reader_class = getattr(
            self._spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        )
        try:
            with closing(reader_class.open(self._settings, self._path(path))) as reader:
                schema = reader.getFileMetaData().getSchema()
                return schema.getFieldCount(), schema.toString()
        except SPARK_ERRORS:
            return None

    def temporary_folder(self, parent: str) -> TemporaryFolder:
        """Create a temporary folder under ``parent``."""
        return TemporaryFolder(self._files, self._path, parent)

    def _rename_over(self, source_path: JavaObject, target_path: JavaObject) -> None:
        """Rename with ``FileContext``, the only Hadoop API that can replace a file in one operation."""
        jvm = self._spark._jvm
        rename_enum = getattr(jvm, f"{_HADOOP_FS_PACKAGE}.Options$Rename")
        rename_options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        rename_options[0] = rename_enum.OVERWRITE
        file_context_class = getattr(jvm, f"{_HADOOP_FS_PACKAGE}.FileContext")
        file_context = file_context_class.getFileContext(
            self._files.getUri(), self._settings
        )
        file_context.rename(source_path, target_path, rename_options)

    def _copy_over(self, source_path: JavaObject, target_path: JavaObject) -> None:
        """Overwrite the target in place, as a fallback for file systems without a ``FileContext``."""
        file_util = getattr(self._spark._jvm, f"{_HADOOP_FS_PACKAGE}.FileUtil")
        file_util.copy(
            self._files,
            source_path,
            self._files,
            target_path,
            False,
            True,
            self._settings,
        )
