"""File operations that DataFrame writers do not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 20


class SharedPath:
    """A file or directory path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = str(location)
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = self._hadoop("fs.Path")(self._location)
        self._files = self._path.getFileSystem(self._settings)

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._location.rstrip('/')}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, with S3 schemes normalized to ``s3`` for non-Hadoop libraries."""
        return re.sub(
            "^s3[an]:",
            "s3:",
            self._files.makeQualified(self._path).toUri().toASCIIString(),
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def byte_count(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8")

    def write_text(
        self, text: str, followed_by: Iterable[SharedPath] = (), replace: bool = False
    ) -> None:
        """Write ``text``, then the contents of the ``followed_by`` files. Readers never see a partial file.

        Raises ``FileExistsError`` if the file exists and ``replace`` is false.
        """
        temp_path = self._hadoop("fs.Path")(
            self._path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        with closing(self._files.create(temp_path, False)) as target:
            target.write(text.encode("utf-8"))
            for part in followed_by:
                with closing(part._files.open(part._path)) as source:
                    self._hadoop("io.IOUtils").copyBytes(
                        source, target, _COPY_BUFFER_BYTES
                    )
        if replace and self.exists():
            self._overwrite_with(temp_path)
        elif self.exists() or not self._files.rename(temp_path, self._path):
            raise (FileExistsError if self.exists() else OSError)(
                f"Cannot create {self}"
            )

    def new_temporary_folder(self) -> SharedPath:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"spokehouse-{uuid.uuid4().hex}"
        temp_dir._files.mkdirs(temp_dir._path)
        temp_dir._files.deleteOnExit(temp_dir._path)
        return temp_dir

    def remove(self) -> None:
        """Recursively delete this path. Intended for scratch directories created by this application."""
        self._files.delete(self._path, True)

    def _overwrite_with(self, temp_path) -> None:
        rename_enum = self._hadoop("fs.Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop("fs.FileContext").getFileContext(
            self._files.getUri(), self._settings
        )
        context.rename(temp_path, self._path, options)

    def _hadoop(self, name: str):
        return getattr(self._spark._jvm, f"org.apache.hadoop.{name}")
