"""Validation of uploaded CSV lines against the time entry schema.

Spark's CSV reader is too permissive for billing data: it accepts ``+1`` and padded numbers, and
does not report which field was invalid. No valid value contains a comma or a quote, so lines can
be split and validated with plain column expressions.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourbook.functions.dates import strict_date
from hourbook.functions.durations import duration_seconds
from hourbook.functions.text import strict_integer
from hourbook.schemas import ENTRY_COLUMNS

# Field values that represent null in an upload.
NULL_MARKERS = ("", "\\N")

# Maps each CSV field, in order, to its typed output column and its parser.
_FIELDS = {
    "project_id": ("project_id", partial(strict_integer, kind="bigint")),
    "user_id": ("user_id", partial(strict_integer, kind="bigint")),
    "task_date": ("task_date", strict_date),
    "task_hours": ("task_seconds", duration_seconds),
    "calc_allocated_hours": ("allocated_seconds", duration_seconds),
    "status": ("status", partial(strict_integer, kind="int")),
}
TYPED_COLUMNS = [typed_column for typed_column, _ in _FIELDS.values()]


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each ``raw_line`` into typed columns and add a rejection ``reason`` (null if valid)."""
    fields = F.split(F.regexp_replace("raw_line", r"\r\z", ""), ",", -1)
    parsed_df = (
        lines_df.withColumn("_fields", fields)
        .withColumns(
            {
                f"_{name}": _unquote_field(F.get("_fields", i))
                for i, name in enumerate(_FIELDS)
            }
        )
        .withColumns(
            {
                typed_column: parse(f"_{name}")
                for name, (typed_column, parse) in _FIELDS.items()
            }
        )
    )
    field_count = F.size("_fields")
    reason = F.when(
        field_count != len(ENTRY_COLUMNS),
        F.format_string(f"expected {len(ENTRY_COLUMNS)} fields, found %d", field_count),
    )
    for name, (typed_column, _) in _FIELDS.items():
        reason = reason.when(
            F.isnotnull(f"_{name}") & F.isnull(typed_column), f"invalid {name}"
        )
    return parsed_df.select(*lines_df.columns, *TYPED_COLUMNS, reason.alias("reason"))


def _unquote_field(field: Column) -> Column:
    """Strip a field's enclosing quotes and convert null markers to null."""
    unquoted = F.regexp_replace(field, r'(?s)\A"(.*)"\z', "$1")
    return F.when(~unquoted.isin(*NULL_MARKERS), unquoted)
