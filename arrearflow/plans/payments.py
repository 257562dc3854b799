"""Plans that apply column rules to raw payment rows and build payment reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearflow.functions import rules
from arrearflow.functions.numbers import packed_amount
from arrearflow.operators.standardise import ColumnRules, standardise
from arrearflow.plans.workspace import Workspace
from arrearflow.reports import payments
from arrearflow.sinks.tables import overwrite_table
from arrearflow.sources.tables import read_table

STANDARD_PAYMENT = {
    "row_id": "keep",
    "source_name": "add_feed_prefix",
    "cve_patron": "trim",
    "cve_delegacion": "default_district",
    "cve_nss": "default_worker_number",
    "nombre_trabajador": "clean_text",
    "folio_incapacidad": ["clean_text", "default_folio"],
    "fec_movto_incidencia": ["clean_text", "default_incident_date"],
    "dias_cotizados": ["clean_text", "digits_or_zero"],
    "salario_diario": ["clean_text", "digits_or_zero", "implied_decimals_2"],
}

IMPLIED_DECIMALS = {
    "porcentaje": 1,
    "salario_diario": 2,
    "prima_riesgo": 5,
    "factor_ajuste": 6,
}


def standardise_payments(
    spark: SparkSession, data_dir: str, column_rules: ColumnRules = STANDARD_PAYMENT
) -> DataFrame:
    """Apply the column rules to the payments, write the final table and return it."""
    table = Workspace.create(spark).final("pagos")
    overwrite_table(
        standardise(read_table(spark, data_dir, "payment_rows"), column_rules), table
    )
    return spark.table(table)


def clean_free_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean separators, invalid characters and placeholder text from worker names."""
    return _apply_payment_rules(spark, data_dir, {"nombre_trabajador": "clean_text"})


def trim_and_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the fixed-width fields and add the feed prefix to source names."""
    trim_rules = dict.fromkeys(
        ["cve_patron", "periodo", "cve_nss", "folio_incapacidad"], "trim"
    )
    return _apply_payment_rules(
        spark, data_dir, {**trim_rules, "source_name": "add_feed_prefix"}
    )


def remove_commas_and_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove thousands separators from amounts and the bank marker from references."""
    removal_rules = {"importe": "remove_commas", "referencia": "remove_bank_marker"}
    return _apply_payment_rules(spark, data_dir, removal_rules)


def fill_missing_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values in the columns that have a defined default."""
    default_rules = {
        "cve_nss": "default_worker_number",
        "folio_incapacidad": "default_folio",
        "fec_movto_incidencia": "default_incident_date",
        "cve_delegacion": "default_district",
    }
    return _apply_payment_rules(spark, data_dir, default_rules)


def digits_or_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default the contribution days to 0 unless the value contains only digits."""
    return _apply_payment_rules(spark, data_dir, {"dias_cotizados": "digits_or_zero"})


def scale_implied_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert fields with implied decimal places to numeric values."""
    scale_rules = {
        name: rules.implied_decimals(scale) for name, scale in IMPLIED_DECIMALS.items()
    }
    return _apply_payment_rules(spark, data_dir, scale_rules)


def decode_base62_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each base62-encoded fee with its decoded amount."""
    fee = packed_amount(F.col("cuota_b62")).alias("cuota")
    return read_table(spark, data_dir, "payment_rows").select(
        "row_id", "cuota_b62", fee
    )


def default_invalid_dates(
    spark: SparkSession, data_dir: str, formats: Sequence[str] = ("yyyyMMdd",)
) -> DataFrame:
    """Replace start dates with the default if none of `formats` can parse them."""
    return _apply_start_date_rule(spark, data_dir, rules.default_invalid_date(formats))


def lenient_date_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace start dates with the default if no common date format can parse them."""
    return _apply_start_date_rule(spark, data_dir, rules.default_non_date)


def rule_impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values replaced by each default rule per month."""
    return payments.measure_rule_impact(read_table(spark, data_dir, "payment_rows"))


def payments_against_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile payments with credits by employer and period."""
    payment_rows = read_table(spark, data_dir, "payment_rows")
    return payments.reconcile_with_credits(
        payment_rows, read_table(spark, data_dir, "movements")
    )


def resent_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payments, identifying each group by its lowest `row_id`."""
    return payments.find_duplicate_payments(read_table(spark, data_dir, "payment_rows"))


def _apply_payment_rules(
    spark: SparkSession, data_dir: str, column_rules: ColumnRules
) -> DataFrame:
    payment_rows = read_table(spark, data_dir, "payment_rows")
    return standardise(payment_rows, {"row_id": "keep", **column_rules})


def _apply_start_date_rule(
    spark: SparkSession, data_dir: str, rule: rules.DefaultRule
) -> DataFrame:
    column = "fec_ini_desc_info"
    return read_table(spark, data_dir, "payment_rows").select(
        "row_id",
        rule(F.col(column)).alias(column),
        rule.replaces(F.col(column)).alias("defaulted"),
    )
