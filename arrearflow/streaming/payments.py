"""Daily fee totals from the stream of payment rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arrearflow.functions.numbers import is_packed_amount, packed_amount
from arrearflow.functions.rules import default_district
from arrearflow.streaming.live_table import LiveTable


def total_daily_fees(payment_rows: DataFrame, table: LiveTable) -> StreamingQuery:
    """Upsert payment counts and decoded fee totals into `table` by receipt date and district."""
    fee = F.col("cuota_b62")
    totals = payment_rows.groupBy(
        F.col("received_at").cast("date").alias("day"),
        default_district(F.col("cve_delegacion")).alias("district"),
    ).agg(
        F.count("*").alias("payments"),
        F.count_if(~is_packed_amount(fee)).alias("undecodable"),
        F.sum(packed_amount(fee)).alias("fees"),
    )
    return table.start(totals, ["day", "district"])
