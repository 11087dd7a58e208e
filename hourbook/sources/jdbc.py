"""JDBC reader for relational databases."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from itertools import pairwise
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hourbook.parameters import require_positive
from hourbook.schemas import SCHEMAS, conform_to_schema

_DAILY_COUNTS_SQL = (
    "SELECT CAST(task_date AS DATE) AS task_day, COUNT(*) AS entries "
    "FROM timesheet GROUP BY CAST(task_date AS DATE)"
)


@dataclass(frozen=True)
class Database:
    """A source database.

    ``options`` are Spark's JDBC options, such as ``user`` and ``password``; they are excluded from
    ``repr`` to keep credentials out of logs. Each table is read in parallel in about ``slices``
    partitions, each with its own connection.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    slices: int = 8

    def __post_init__(self) -> None:
        require_positive(slices=self.slices)

    def read_table(self, spark: SparkSession, name: str) -> DataFrame:
        """Read an input table with its declared types. Filters are pushed down to the database."""
        schema = SCHEMAS[name]
        if name != "timesheet":
            partition_column = (
                "user_id" if "user_id" in schema.names else schema.names[0]
            )
            return self._read(
                spark, name, schema, **self._id_ranges(spark, name, partition_column)
            )
        # Safe to collect: one row per calendar day, regardless of the number of entries.
        daily_counts = self.read_query(
            spark, _DAILY_COUNTS_SQL, "task_day date, entries bigint"
        ).collect()
        ((_, date_type),) = self.read_query(
            spark, "SELECT task_date FROM timesheet"
        ).dtypes
        predicates = build_partition_predicates(
            dict(daily_counts), self.slices, date_type.startswith("timestamp")
        )
        return self._read(spark, name, schema, predicates=predicates)

    def read_query(
        self,
        spark: SparkSession,
        query: str,
        schema: StructType | str | None = None,
        partition_column: str | None = None,
    ) -> DataFrame:
        """Push ``query`` down to the database and load only its result, cast to ``schema``.

        Without a schema, column names and types come from the database. To read a large result in
        parallel, set ``partition_column`` to one of its integer columns.
        """
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        subquery = f"({query}) query_result"
        partition_options = (
            self._id_ranges(spark, subquery, partition_column)
            if partition_column
            else {}
        )
        return self._read(spark, subquery, schema, **partition_options)

    def _id_ranges(
        self, spark: SparkSession, table: str, column: str
    ) -> dict[str, Any]:
        """Build JDBC options that partition ``column`` into equal ranges between its min and max.

        Spark assigns nulls to the first partition.
        """
        bounds_query = (
            f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {table}"
        )
        low, high = self.read_query(
            spark, bounds_query, "low bigint, high bigint"
        ).first()
        if low is None:
            return {}
        return dict(
            column=column, lowerBound=low, upperBound=high, numPartitions=self.slices
        )

    def _read(
        self,
        spark: SparkSession,
        table: str,
        schema: StructType | None,
        **partition_options: Any,
    ) -> DataFrame:
        properties = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.options,
        }
        if schema is None:
            return spark.read.jdbc(
                self.url, table, properties=properties, **partition_options
            )
        # Request the declared types through customSchema. By default, JDBC maps a TIME to a time of
        # day, which cannot hold 25:00:00, and a one-digit flag to a boolean. Dates are cast after
        # the read, or a filter pushed down to a DATETIME would cut off its last day at midnight.
        column_types = {
            column.name: column.dataType.simpleString() for column in schema
        }
        column_defs = (
            f"{name} {data_type}"
            for name, data_type in column_types.items()
            if data_type != "date"
        )
        properties["customSchema"] = ", ".join(column_defs)
        df = spark.read.jdbc(
            self.url, table, properties=properties, **partition_options
        )
        return conform_to_schema(df, schema, table)


def build_partition_predicates(
    entries_per_day: Mapping[date | None, int],
    num_partitions: int,
    is_timestamp: bool = False,
) -> list[str]:
    """Build SQL predicates that split the timesheet into partitions of roughly equal size.

    Equal-width date ranges are prone to skew: one mistyped year puts nearly all rows in a single
    partition. Boundaries follow the row counts instead, and a partition that is still too large,
    such as one very busy day, is split by user. The outer ranges are open-ended and null dates get
    their own predicate, so every row matches exactly one predicate, even if the counts are stale.
    """
    target_size = max(sum(entries_per_day.values()) / num_partitions, 1)
    boundaries, sizes = [], [0]
    for day in sorted(day for day in entries_per_day if day is not None):
        if sizes[-1] and sizes[-1] + entries_per_day[day] / 2 > target_size:
            boundaries.append(
                f"{{ts '{day} 00:00:00'}}" if is_timestamp else f"{{d '{day}'}}"
            )
            sizes.append(0)
        sizes[-1] += entries_per_day[day]

    range_predicates = [
        _date_range_predicate(low, high)
        for low, high in pairwise([None, *boundaries, None])
    ]
    partitions = [
        *zip(range_predicates, sizes),
        ("task_date IS NULL", entries_per_day.get(None, 0)),
    ]
    return [
        predicate
        for date_predicate, size in partitions
        for predicate in _split_predicate_by_user(
            date_predicate, round(size / target_size)
        )
    ]


def _date_range_predicate(low: str | None, high: str | None) -> str:
    lower_predicate = f"task_date >= {low}" if low else "task_date IS NOT NULL"
    return f"{lower_predicate} AND task_date < {high}" if high else lower_predicate


def _split_predicate_by_user(date_predicate: str, num_buckets: int) -> list[str]:
    if num_buckets <= 1:
        return [date_predicate]
    return [
        f"{date_predicate} AND ABS(MOD(COALESCE(user_id, 0), {num_buckets})) = {n}"
        for n in range(num_buckets)
    ]
