"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Files:
    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def names_in(self, directory: str) -> list[str]:
        fs, hadoop_path = self._locate(directory)
        return (
            sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))
            if fs.exists(hadoop_path)
            else []
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def fingerprint(self, path: str) -> str:
        """Return a fingerprint that changes when a file at or under the path is added, removed or rewritten.

        A directory may contain any number of files, so Spark is used to hash their paths, sizes and modification
        times, without reading their contents.
        """
        fs, hadoop_path = self._locate(path)
        status = fs.getFileStatus(hadoop_path)
        if status.isFile():
            return (
                f"{status.getPath()} {status.getLen()} {status.getModificationTime()}"
            )
        files_df = self._spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        return str(
            files_df.selectExpr(
                "bit_xor(xxhash64(path, length, modificationTime))"
            ).first()[0]
        )

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        fs, temp_path = self._locate(f"{path}.{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not fs.rename(temp_path, self._new_path(path)):
            raise OSError(f"could not publish {path}")

    def move(self, source: str, target: str) -> None:
        """Move a file or directory. The target must not already exist."""
        fs, target_path = self._locate(target)
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(self._new_path(source), target_path):
            raise OSError(f"could not move {source} to {target}")

    def remove(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.delete(hadoop_path, True)

    def remove_at_exit(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.deleteOnExit(hadoop_path)

    def _locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._new_path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path
