"""Derive a change feed from full extracts, for source databases without change data capture."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.operators.changes import sum_net_copies
from hourbook.schemas import ENTRY_COLUMNS
from hourbook.session import using_defaults
from hourbook.sinks.table import StoredTable
from hourbook.sources.tables import Source, open_tables
from hourbook.workspace import output_root

# Nearly all entries are distinct, so a task holds its whole input in memory, at many times the
# Parquet size. A default-size split can have 20 million rows, which would spill before the shuffle.
_SCAN_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}


def compare_extracts(
    spark: SparkSession, older: Source, newer: Source, *, output: str | None = None
) -> DataFrame:
    """Write the diff from the older timesheet to the newer one to ``timesheet_differences``.

    Entries have no primary key, so each distinct row whose count changed becomes an ``insert`` or a
    ``delete``, with the difference in ``copies``. An update appears as one of each. A file with a
    missing column fails the job, since all of its rows would otherwise look updated.
    """
    signed_extracts = (
        open_tables(spark, source)
        .complete("timesheet")
        .withColumn("copies", F.lit(sign))
        for source, sign in ((older, -1), (newer, 1))
    )
    op = F.when(F.col("copies") > 0, "insert").otherwise("delete").alias("op")
    net_changes = sum_net_copies(*signed_extracts).filter("copies != 0")
    table = StoredTable(spark, f"{output_root(spark, output)}/timesheet_differences")
    with using_defaults(spark, _SCAN_SETTINGS):
        table.replace(
            net_changes.select(*ENTRY_COLUMNS, op, F.abs("copies").alias("copies"))
        )
    return table.read()
