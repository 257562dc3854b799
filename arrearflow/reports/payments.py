"""Data quality reports on raw payments, and reconciliation of payments against credits."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrearflow.functions import rules
from arrearflow.functions.numbers import money
from arrearflow.functions.text import trim_to_null

DEFAULTED_FIELDS = {
    "cve_nss": rules.default_worker_number,
    "folio_incapacidad": rules.default_folio,
    "fec_movto_incidencia": rules.default_incident_date,
    "cve_delegacion": rules.default_district,
    "dias_cotizados": rules.digits_or_zero,
}

_ACCOUNT_KEY = ["cve_patron", "periodo"]


def measure_rule_impact(
    payments: DataFrame,
    default_rules: Mapping[str, rules.DefaultRule] = DEFAULTED_FIELDS,
) -> DataFrame:
    """Count the values that each field's default rule would replace, per month of receipt."""
    field_metrics = [
        F.struct(
            F.lit(field).alias("field"),
            F.count("*").alias("total_rows"),
            F.count_if(F.isnull(field)).alias("null_rows"),
            F.count_if(rule.replaces(F.col(field))).alias("replaced_rows"),
        )
        for field, rule in default_rules.items()
    ]
    return (
        payments.groupBy(F.trunc("received_at", "month").alias("month"))
        .agg(F.array(*field_metrics).alias("fields"))
        .select("month", F.inline("fields"))
        .withColumn("replaced_share", F.col("replaced_rows") / F.col("total_rows"))
    )


def reconcile_with_credits(payments: DataFrame, movements: DataFrame) -> DataFrame:
    """Reconcile credits and payments per employer and period, including unmatched keys."""
    credit_counts = (
        _clean_account_keys(movements)
        .groupBy(*_ACCOUNT_KEY)
        .agg(F.count_distinct("credito").alias("credits"))
    )
    payment_totals = (
        _clean_account_keys(payments)
        .withColumn("amount", money(F.col("importe")))
        .groupBy(*_ACCOUNT_KEY)
        .agg(
            F.count("*").alias("payments"),
            F.count_if(F.isnull("amount")).alias("unreadable"),
            F.sum("amount").alias("paid"),
        )
    )
    status = (
        F.when(F.isnull("payments"), "movements_only")
        .when(F.isnull("credits"), "payments_only")
        .otherwise("both")
    )
    metrics = ("credits", "payments", "unreadable", "paid")
    return credit_counts.join(payment_totals, _ACCOUNT_KEY, "full").select(
        *_ACCOUNT_KEY,
        status.alias("status"),
        *[F.zeroifnull(name).alias(name) for name in metrics],
    )


def find_duplicate_payments(payments: DataFrame) -> DataFrame:
    """Return payments received more than once under different IDs, with the overstated amount.

    Rows are duplicates if all their raw fields match, regardless of source file.
    """
    metadata_columns = ("row_id", "received_at", "source_name")
    data_columns = [name for name in payments.columns if name not in metadata_columns]
    overstated_amount = money(F.col("importe")) * (F.col("copies") - 1).cast(
        "decimal(19,0)"
    )
    return (
        payments.groupBy(*data_columns)
        .agg(
            F.min("row_id").alias("row_id"),
            F.count("*").alias("copies"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .where(F.col("copies") > 1)
        .select(
            "row_id",
            *_ACCOUNT_KEY,
            "cve_nss",
            "copies",
            "first_received_at",
            "last_received_at",
            overstated_amount.alias("overstated_by"),
        )
    )


def _clean_account_keys(df: DataFrame) -> DataFrame:
    """Trim the employer and period keys and drop rows where either is null or blank."""
    return df.withColumns(
        {key: trim_to_null(F.col(key)) for key in _ACCOUNT_KEY}
    ).dropna(subset=_ACCOUNT_KEY)
