"""Strict Parquet reader that fails the job if any file is missing a column.

Spark reads a missing column as null, which would be mistaken for no hours worked. Setting the
column's default to a sentinel that never occurs in real data lets the scan itself detect the file.
This also works for streams and avoids reading every footer up front.
"""

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

# Sentinel for a missing column, by data type. Narrower types have no value that is safe to reserve.
_NULL_SENTINELS = {
    "int": "-2147468713",
    "bigint": "-9223371530816476213L",
    "string": "'absent 5f0c1e9a7b3d4c62'",
    "date": "DATE '+200000-01-01'",
    "timestamp": "TIMESTAMP '+200000-01-01 00:00:00Z'",
    "timestamp_ntz": "TIMESTAMP_NTZ '+200000-01-01 00:00:00'",
}


def read_complete(
    reader: DataFrameReader | DataStreamReader, schema: StructType, path: str
) -> DataFrame:
    """Read the files under ``path``, requiring each to contain all columns of ``schema``."""
    sentinels = {
        field.name: _NULL_SENTINELS.get(field.dataType.simpleString())
        for field in schema
    }
    sentinels = {name: sentinel for name, sentinel in sentinels.items() if sentinel}
    defaults = {
        name: {"EXISTS_DEFAULT": sentinel} for name, sentinel in sentinels.items()
    }
    fields = [
        StructField(f.name, f.dataType, metadata=defaults.get(f.name)) for f in schema
    ]

    is_complete = F.lit(True)
    for name, sentinel in sentinels.items():
        error_message = F.concat(
            F.input_file_name(), F.lit(f" lacks the column {name}")
        )
        is_missing = F.col(name) == F.expr(sentinel)
        is_complete = F.when(is_missing, F.raise_error(error_message)).otherwise(
            is_complete
        )
    return reader.schema(StructType(fields)).parquet(path).filter(is_complete)
