"""Small-file I/O via the Hadoop FileSystem API, for any path Spark can read (HDFS, S3, local)."""

from uuid import uuid4

from pyspark.sql import SparkSession

# Write options that skip the _SUCCESS marker. Output is only read after its job has finished.
NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


class Folder:
    """A directory on any file system that the Spark session is configured for."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(path)
        self._fs = self._location.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(self._location).toString()

    def names(self, prefix: str) -> list[str]:
        """Return the sorted entry names starting with `prefix`, or [] if the folder is missing."""
        if not self._fs.exists(self._location):
            return []
        names = (
            entry.getPath().getName() for entry in self._fs.listStatus(self._location)
        )
        return sorted(name for name in names if name.startswith(prefix))

    def last_name(self, pattern: str) -> str | None:
        """Return the last glob match in sort order, or None. Only that name leaves the JVM."""
        sorted_matches = self._fs.globStatus(self._hadoop_path(self._location, pattern))
        return sorted_matches[-1].getPath().getName() if sorted_matches else None

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._hadoop_path(self._location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a new text file by writing a temporary file and renaming it."""
        target_path = self._hadoop_path(self._location, name)
        temp_path = self._hadoop_path(self._location, f".draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")


class StagingFolder(Folder):
    """A uniquely named directory owned by the current run, which can safely delete it."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}{uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def discard(self) -> None:
        """Recursively delete the directory."""
        self._fs.delete(self._location, True)
