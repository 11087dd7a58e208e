"""Ingestion of uploaded timesheet files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.sinks.table import StoredTable
from hourbook.sources.tables import Source, open_tables
from hourbook.sources.uploads import TYPED_COLUMNS, validate_lines
from hourbook.workspace import materialize, output_root

LINE_KEY = ["upload_id", "line_no"]

# Upload ids per partition. Ids increase over time, so a load touches only the last few partitions.
UPLOADS_PER_GROUP = 10_000


def ingest_timesheet_uploads(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Load uploaded CSV lines as typed entries, and quarantine those that fail schema validation.

    Valid lines go to ``uploaded_entries``, and invalid ones to ``quarantined_lines`` with their raw
    text and a reason. Lines are keyed by upload id and line number, so reloading is idempotent.
    Returns the validation result for every line loaded so far.
    """
    root = output_root(spark, output)
    entries = StoredTable(
        spark, f"{root}/uploaded_entries", partition_by="upload_group"
    )
    quarantine = StoredTable(
        spark, f"{root}/quarantined_lines", partition_by="upload_group"
    )

    data_lines = open_tables(spark, source).uploads.filter(F.col("line_no") > 1)
    validated = materialize(validate_lines(data_lines.distinct()))
    _append_new_lines(
        entries, validated.filter(F.isnull("reason")).select(*LINE_KEY, *TYPED_COLUMNS)
    )
    _append_new_lines(
        quarantine,
        validated.filter(F.isnotnull("reason")).select(*LINE_KEY, "raw_line", "reason"),
    )

    return (
        entries.read()
        .unionByName(quarantine.read(), allowMissingColumns=True)
        .select(
            *LINE_KEY, F.isnull("reason").alias("accepted"), *TYPED_COLUMNS, "reason"
        )
    )


def _append_new_lines(table: StoredTable, lines: DataFrame) -> None:
    lines = lines.withColumn(
        "upload_group", F.expr(f"upload_id div {UPLOADS_PER_GROUP}")
    )
    if table.exists:
        lines = materialize(
            lines.join(table.read(table.partitions_of(lines)), LINE_KEY, "left_anti")
        )
        if lines.isEmpty():
            return
    table.append(lines)
    table.compact_partitions()
