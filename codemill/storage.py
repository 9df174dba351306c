"""File utilities for any file system that Spark supports."""

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class StoragePath:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        path = self._java("org.apache.hadoop.fs.Path")(str(location))
        self._files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "StoragePath":
        return StoragePath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def signature(self) -> list[tuple[int, int, int]]:
        """Return the file count, size in bytes and modification time for each match of this path or glob."""
        signature = []
        for status in self._files.globStatus(self._path) or []:
            summary = self._files.getContentSummary(status.getPath())
            signature.append(
                (
                    summary.getFileCount(),
                    summary.getLength(),
                    status.getModificationTime(),
                )
            )
        return signature

    def size(self) -> int:
        """Return the total size in bytes of all matches of this path or glob."""
        return sum(length for _, length, _ in self.signature())

    def move_to(self, target: "StoragePath") -> None:
        """Rename this file or directory. The target must not exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"Cannot move {self} to {target}")

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create the file atomically via a temporary file and rename. Raise FileExistsError if it exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.pending")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        context = self._java("org.apache.hadoop.fs.FileContext").getFileContext(
            self._path.toUri(), self._files.getConf()
        )
        no_overwrite = self._spark.sparkContext._gateway.new_array(
            self._java("org.apache.hadoop.fs.Options$Rename"), 0
        )
        try:
            context.rename(temp_path, self._path, no_overwrite)
        except Py4JJavaError as error:
            if self.exists():
                raise FileExistsError(str(self)) from error
            raise

    def _java(self, class_name: str):
        return getattr(self._spark._jvm, class_name)


class TemporaryFolder(StoragePath):
    """A uniquely named temporary directory, deleted when its ``with`` block or the application exits."""

    def __init__(self, spark: SparkSession, parent_dir: str, label: str):
        super().__init__(spark, f"{parent_dir}/codemill-{label}-{uuid.uuid4().hex}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def __enter__(self) -> str:
        return str(self)

    def __exit__(self, *exc_info: object) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
