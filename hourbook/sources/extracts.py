"""Reader for a folder of Parquet extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hourbook.files import Folder
from hourbook.schemas import conform_to_schema
from hourbook.sinks.table import StoredTable
from hourbook.sources.parquet import read_complete

# Schema inference runs a Spark job, so cache the result by path and modification time.
_schema_cache: dict[tuple[str, int], StructType] = {}


class ExtractSource:
    """A folder that holds each table as ``<table>.parquet`` or as output of the extract job."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)

    def read_table(self, name: str) -> DataFrame:
        """Read a table with its inferred schema, so that missing columns can be detected."""
        path, modified_at = self._locate(name)
        if (path, modified_at) not in _schema_cache:
            _schema_cache[path, modified_at] = self.spark.read.parquet(path).schema
        return self.spark.read.schema(_schema_cache[path, modified_at]).parquet(path)

    def read_complete(self, name: str, declared_schema: StructType) -> DataFrame:
        """Read a table with its declared types. The scan fails if any file is missing a column."""
        inferred_schema = self.read_table(name).schema
        read_schema = StructType(
            [
                field
                for field in inferred_schema
                if field.name.lower() in declared_schema.names
            ]
        )
        df = read_complete(self.spark.read, read_schema, self._locate(name)[0])
        return conform_to_schema(df, declared_schema, name)

    def _locate(self, name: str) -> tuple[str, int]:
        relative_path = f"{name}.parquet"
        if not self._folder.exists(relative_path):
            table = StoredTable(self.spark, self._folder.path_of(name))
            if not table.exists:
                raise FileNotFoundError(f"{self._folder.path} has no table {name}")
            relative_path = f"{name}/{table.folders[0]}"
        return self._folder.path_of(relative_path), self._folder.changed_at(
            relative_path
        )
