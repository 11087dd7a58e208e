"""Schemas of the input tables.

Only ``user_details`` and ``project_details`` have a primary key. In the other tables, ids may be
null or orphaned, rows may be duplicated, and flags may hold any integer.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


USER_DETAILS = _table(
    user_id=LongType(),
    first_name=StringType(),
    last_name=StringType(),
    active=IntegerType(),
)

PROJECT_DETAILS = _table(
    project_id=LongType(),
    project_name=StringType(),
    sow_id=StringType(),
    total_hours=IntegerType(),
    start_date=DateType(),
    end_date=DateType(),
    project_classification=StringType(),
    budget=DecimalType(12, 2),
    billable=IntegerType(),
    utilization=IntegerType(),
)

PROJECT_USER_MAPPING = _table(
    project_id=LongType(),
    user_id=LongType(),
    manager=IntegerType(),
    hourly_rate=DecimalType(10, 2),
)

TIMESHEET = _table(
    project_id=LongType(),
    user_id=LongType(),
    task_date=DateType(),
    task_hours=StringType(),
    calc_allocated_hours=StringType(),
    status=IntegerType(),
)

TIMESHEET_CHANGES = _table(
    change_id=LongType(),
    changed_at=TimestampNTZType(),
    op=StringType(),
    **{
        f"{prefix}_{field.name}": field.dataType
        for prefix in ("old", "new")
        for field in TIMESHEET
    },
)

TIMESHEET_UPLOADS = _table(
    upload_id=LongType(), line_no=IntegerType(), raw_line=StringType()
)

RATE_CHANGES = _table(
    change_id=LongType(),
    project_id=LongType(),
    user_id=LongType(),
    effective_date=DateType(),
    hourly_rate=DecimalType(10, 2),
)

REPORT_REQUESTS = _table(
    request_id=LongType(), start_text=StringType(), end_text=StringType()
)

SCHEMAS = {
    "user_details": USER_DETAILS,
    "project_details": PROJECT_DETAILS,
    "project_user_mapping": PROJECT_USER_MAPPING,
    "timesheet": TIMESHEET,
    "timesheet_changes": TIMESHEET_CHANGES,
    "timesheet_uploads": TIMESHEET_UPLOADS,
    "rate_changes": RATE_CHANGES,
    "report_requests": REPORT_REQUESTS,
}

# Time entries have no primary key, so they are identified by all six columns.
ENTRY_COLUMNS = TIMESHEET.fieldNames()

# A member is one employee on one project.
MEMBER_KEY = ["project_id", "user_id"]


def conform_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Select the schema's columns in order and cast them to their declared types.

    Column names are matched case-insensitively. A missing column raises ``ValueError``, because
    filling it with nulls would look like a period with no logged work.
    """
    existing_columns = {column.lower() for column in df.columns}
    missing_columns = [
        field.name for field in schema if field.name.lower() not in existing_columns
    ]
    if missing_columns:
        raise ValueError(
            f"{table_name} lacks the column(s) {', '.join(missing_columns)}"
        )
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    columns = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*columns).limit(0)
