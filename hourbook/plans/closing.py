"""Month-end close: invoices with adjustments for late-arriving changes to prior months."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions.dates import month_start
from hourbook.functions.measures import (
    billing_amount,
    hours,
    zero_if_null,
    sum_if,
    multiply_seconds,
)
from hourbook.operators.bloom import bloom_might_contain
from hourbook.operators.changes import (
    explode_changes,
    deduplicate_changes,
    sum_net_copies,
)
from hourbook.operators.filters import filter_billable_projects
from hourbook.operators.joins import filter_by_users, filter_by_projects
from hourbook.operators.rates import get_latest_daily_rates, with_effective_rate
from hourbook.parameters import Period
from hourbook.schemas import ENTRY_COLUMNS, MEMBER_KEY
from hourbook.sinks.table import StoredTable
from hourbook.sources.tables import Source, Tables, open_tables, with_duration_seconds
from hourbook.workspace import materialize, output_root

_MEASURE_COLUMNS = ["hours", "unpriced_hours", "amount"]


class InvoiceRegister:
    """The ``invoice_register`` table under ``root``, partitioned by closed month.

    Invoices and their lines share one table so that each month is committed atomically.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._table = StoredTable(
            spark, f"{root}/invoice_register", partition_by="closed_month"
        )

    def replace_month(self, month: str, invoices: DataFrame, lines: DataFrame) -> None:
        register_df = invoices.unionByName(lines, allowMissingColumns=True)
        self._table.replace_partitions(
            register_df.withColumn("closed_month", F.lit(month)), {month}
        )

    def invoices(self, month: str) -> DataFrame:
        invoices_df = self._table.read({month}).filter(F.isnull("user_id"))
        return invoices_df.select(
            "project_id", *_MEASURE_COLUMNS, "correction", "amount_due"
        )

    def lines(self, month: str) -> DataFrame:
        """Return invoice lines per member and month worked, including prior-month adjustments."""
        lines_df = self._table.read({month}).filter(F.isnotnull("user_id"))
        return lines_df.select(*MEMBER_KEY, "month_worked", *_MEASURE_COLUMNS)


def close_billing_month(
    spark: SparkSession,
    source: Source,
    *,
    month: str = "2025-01",
    output: str | None = None,
) -> DataFrame:
    """Issue a monthly invoice for each billable project, including prior-month adjustments.

    The change feed is applied to the timesheet, and each entry is priced at the rate effective on
    its date. Prior months are assumed to have been invoiced from the unmodified timesheet; the
    feed's net effect on their amount is the ``correction``. Rerunning a month overwrites its invoices.
    """
    period = Period.month(month)
    lines = materialize(_get_uninvoiced_lines(open_tables(spark, source), period))
    is_closing_month = F.col("month_worked") == period.start

    def sum_measure(col_name: str, condition: Column = is_closing_month) -> Column:
        return zero_if_null(sum_if(condition, col_name))

    invoices = (
        lines.groupBy("project_id")
        .agg(
            hours(sum_measure("seconds")).alias("hours"),
            hours(sum_measure("unpriced_seconds")).alias("unpriced_hours"),
            billing_amount(sum_measure("worth")).alias("amount"),
            billing_amount(sum_measure("worth", ~is_closing_month)).alias("correction"),
            billing_amount(F.sum("worth")).alias("amount_due"),
            F.bool_or(is_closing_month).alias("has_entries"),
        )
        .filter("has_entries OR correction != 0")
        .drop("has_entries")
    )
    invoice_lines = lines.select(
        *MEMBER_KEY,
        "month_worked",
        hours("seconds").alias("hours"),
        hours("unpriced_seconds").alias("unpriced_hours"),
        billing_amount("worth").alias("amount"),
    )
    register = InvoiceRegister(spark, output_root(spark, output))
    register.replace_month(month, invoices, filter_by_projects(invoice_lines, invoices))
    return register.invoices(month)


def _get_uninvoiced_lines(tables: Tables, period: Period) -> DataFrame:
    """Return uninvoiced seconds and their unrounded value per billable member and month worked."""
    daily_totals = (
        with_duration_seconds(_get_uninvoiced_entries(tables, period))
        .groupBy(*MEMBER_KEY, "task_date")
        .agg(F.sum(F.col("task_seconds") * F.col("copies")).alias("seconds"))
        .dropna()
    )
    lines = (
        with_effective_rate(daily_totals, get_latest_daily_rates(tables.rate_changes))
        .groupBy(*MEMBER_KEY, month_start().alias("month_worked"))
        .agg(
            F.sum("seconds").alias("seconds"),
            zero_if_null(sum_if(F.isnull("hourly_rate"), "seconds")).alias(
                "unpriced_seconds"
            ),
            zero_if_null(F.sum(multiply_seconds("seconds", "hourly_rate"))).alias(
                "worth"
            ),
        )
        .filter(
            (F.col("month_worked") == period.start)
            | F.expr("seconds != 0 OR worth != 0")
        )
    )
    return filter_by_users(
        filter_by_projects(lines, filter_billable_projects(tables.projects)),
        tables.users,
    )


def _get_uninvoiced_entries(tables: Tables, period: Period) -> DataFrame:
    """Return entries with a nonzero ``copies`` delta: current count minus invoiced count.

    Prior-month timesheet rows are needed only where the change feed deletes them, to cap deletes at
    the existing row count. The history is therefore scanned, but very little of it is shuffled.
    """
    is_due = F.col("task_date") <= period.end
    is_prior_month = F.col("task_date") < period.start
    net_changes = materialize(
        sum_net_copies(
            explode_changes(deduplicate_changes(tables.changes)).filter(is_due)
        )
    )
    might_be_deleted = bloom_might_contain(
        net_changes.filter(is_prior_month & (F.col("copies") < 0)).select(
            *ENTRY_COLUMNS
        )
    )
    existing_entries = tables.timesheet.filter(
        is_due & (~is_prior_month | might_be_deleted)
    ).withColumns({"copies": F.lit(1), "invoiced": is_prior_month.cast("int")})
    uninvoiced_count = F.greatest(F.sum("copies"), F.lit(0)) - zero_if_null(
        F.sum("invoiced")
    )
    return (
        existing_entries.unionByName(net_changes, allowMissingColumns=True)
        .groupBy(*ENTRY_COLUMNS)
        .agg(uninvoiced_count.alias("unsettled"))
        .filter("unsettled != 0")
        .withColumnRenamed("unsettled", "copies")
    )
