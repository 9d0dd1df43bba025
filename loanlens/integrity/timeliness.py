"""Measure ingestion delay from the business date, to assess when a month's data is complete."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit

from loanlens.functions.dates import month_start, utc_date
from loanlens.operators.projection import union_by_name

BUSINESS_DATES = {
    "payments": "payment_date",
    "credit_history": "report_date",
    "delinquencies": "as_of_date",
    "feature_store": "snapshot_date",
    "predictions": "snapshot_date",
}


def late_arrivals(tables: Mapping[str, DataFrame], grace_days: int = 3) -> DataFrame:
    """Return total rows, rows delayed beyond ``grace_days`` and max delay per table and month."""
    delays = [
        df.select(
            lit(name).alias("table_name"),
            month_start(col(BUSINESS_DATES[name])).alias("month"),
            datediff(utc_date(col("created_at")), BUSINESS_DATES[name]).alias("delay"),
        )
        for name, df in tables.items()
    ]
    monthly_groups = union_by_name(*delays).groupBy("table_name", "month")
    return monthly_groups.agg(
        count("*").alias("n_rows"),
        count_if(col("delay") > grace_days).alias("n_late"),
        F.max("delay").alias("max_delay_days"),
    )
