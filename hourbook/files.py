"""File operations that Spark does not expose, for any Hadoop-compatible file system."""

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        return self._system.exists(self._locate(name))

    def changed_at(self, name: str) -> int:
        return self._system.getFileStatus(self._locate(name)).getModificationTime()

    def names_in(self, name: str) -> list[str]:
        """Return the sorted names in subdirectory ``name``, or an empty list if it is missing."""
        statuses = (
            self._system.listStatus(self._locate(name)) if self.exists(name) else []
        )
        return sorted(status.getPath().getName() for status in statuses)

    def move(self, name: str, new_name: str) -> None:
        """Move a file or subdirectory with a single rename. ``new_name`` must not already exist."""
        source = self._locate(name)
        target = self._locate(new_name)
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(source, target):
            raise OSError(
                f"cannot move {self.path_of(name)} to {self.path_of(new_name)}"
            )

    def read_text(self, name: str) -> str:
        return self.read_file(name).decode()

    def read_file(self, name: str) -> bytes:
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a small file atomically. The file must not already exist."""
        temp_path = self._locate(f"{name}.{uuid4().hex}.tmp")
        target = self._locate(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._system.exists(target) or not self._system.rename(temp_path, target):
            self._system.delete(temp_path, False)
            raise FileExistsError(self.path_of(name))

    def _locate(self, name: str) -> JavaObject:
        return self._hadoop_path(self.path_of(name))


class ScratchFolder(Folder):
    """A uniquely named temporary directory under ``parent``, deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.name = f"scratch-{uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")
        self._system.mkdirs(self._locate("."))
        self._system.deleteOnExit(self._locate("."))

    def remove(self) -> None:
        self._system.delete(self._locate("."), True)
        self._system.cancelDeleteOnExit(self._locate("."))
