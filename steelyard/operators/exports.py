"""Report exports: display text for statements and JSON lines for machine readers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steelyard.functions import formatting as fmt


def format_statement(payables: DataFrame) -> DataFrame:
    """The factory payables report rendered as display text."""
    return payables.select("factory_id", fmt.rupees("payable").alias("payable_rupees"),
                           fmt.rupees_short("payable").alias("payable_short"),
                           fmt.compact("booked_value").alias("booked_compact"))


def format_dates_labels(register: DataFrame) -> DataFrame:
    """The sales register's dates, invoice labels and dues rendered as display text."""
    return register.select("sale_id", fmt.day_month_year("sale_date").alias("sale_date_text"),
                           fmt.long_date("credit_date").alias("credit_date_text"),
                           fmt.invoice_label("sale_invoice_no", "sale_id").alias("invoice_label"),
                           fmt.number("balance_due", 2).alias("due_text"))


def json_lines(report: DataFrame, key: str) -> DataFrame:
    """Each row as one compact JSON object in column order, nulls written as null.

    Dates print as YYYY-MM-DD and decimals with every digit of their scale.
    """
    return report.select(key, F.to_json(F.struct(*report.columns), {"ignoreNullFields": "false"}).alias("json"))
