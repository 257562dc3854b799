"""DuckDB SQL equivalents of the plans in `plans.payments`."""

from arrearflow.plans.common_sql import is_digits_sql, trimmed, parse_timestamp_sql


def _clean_text_sql(expr: str) -> str:
    with_spaces = f"regexp_replace(substr({expr}, 1, 32767), '[$_]', ' ', 'g')"
    without_invalid_chars = rf"""regexp_replace({with_spaces}, '[\\|,"}}@]', '', 'g')"""
    without_placeholders = (
        f"replace(replace({without_invalid_chars}, '     ????', ''), '?', '')"
    )
    return f"trim(replace({without_placeholders}, 'yyyymmdd', ''), ' ')"


def _scale_decimal_sql(expr: str, divisor: int) -> str:
    number = f"try_cast({trimmed(expr)} AS DOUBLE)"
    return rf"""CASE WHEN isfinite({number})
        AND regexp_full_match({trimmed(expr)}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        THEN {number} / {divisor} END"""


# Maps each column name to (replacement condition, default value).
_DEFAULTS = {
    "cve_nss": (
        "coalesce(cve_nss, 'Null') IN ('Null', 'None', '    ', '        ', '           ')",
        "999999999999999",
    ),
    "folio_incapacidad": (
        "coalesce(folio_incapacidad, '') IN ('', 'Null', 'None', '        ')",
        "0",
    ),
    "fec_movto_incidencia": (
        "coalesce(fec_movto_incidencia, '') IN ('', 'Null', 'None', '        ', '00000000')",
        "99991231",
    ),
    "cve_delegacion": ("cve_delegacion = '0'", "99"),
    "dias_cotizados": (f"NOT {is_digits_sql('dias_cotizados')}", "0"),
}


def _fill_default_sql(name: str) -> str:
    condition, default_value = _DEFAULTS[name]
    return f"CASE WHEN {condition} THEN '{default_value}' ELSE {name} END AS {name}"


STANDARDISE_PAYMENTS = f"""
    WITH cleaned AS (
        SELECT * REPLACE (
            {_clean_text_sql("nombre_trabajador")} AS nombre_trabajador,
            {_clean_text_sql("folio_incapacidad")} AS folio_incapacidad,
            {_clean_text_sql("fec_movto_incidencia")} AS fec_movto_incidencia,
            {_clean_text_sql("dias_cotizados")} AS dias_cotizados,
            {_clean_text_sql("salario_diario")} AS salario_diario)
        FROM payment_rows)
    SELECT row_id, 'RSUA' || source_name AS source_name, trim(cve_patron, ' ') AS cve_patron,
        {_fill_default_sql("cve_delegacion")}, {_fill_default_sql("cve_nss")}, nombre_trabajador,
        {_fill_default_sql("folio_incapacidad")}, {_fill_default_sql("fec_movto_incidencia")},
        {_fill_default_sql("dias_cotizados")},
        CASE WHEN NOT {is_digits_sql("salario_diario")} THEN 0
             ELSE {_scale_decimal_sql("salario_diario", 100)} END AS salario_diario
    FROM cleaned
"""

CLEAN_FREE_TEXT = f"""
    SELECT row_id, {_clean_text_sql("nombre_trabajador")} AS nombre_trabajador FROM payment_rows
"""

TRIM_AND_PREFIX = """
    SELECT row_id, trim(cve_patron, ' ') AS cve_patron, trim(periodo, ' ') AS periodo,
        trim(cve_nss, ' ') AS cve_nss, trim(folio_incapacidad, ' ') AS folio_incapacidad,
        'RSUA' || source_name AS source_name
    FROM payment_rows
"""

REMOVE_COMMAS_AND_MARKER = """
    SELECT row_id, replace(importe, ',', '') AS importe,
        replace(referencia, '0353', '') AS referencia
    FROM payment_rows
"""

FILL_MISSING_DEFAULTS = f"""
    SELECT row_id, {_fill_default_sql("cve_nss")}, {_fill_default_sql("folio_incapacidad")},
        {_fill_default_sql("fec_movto_incidencia")}, {_fill_default_sql("cve_delegacion")}
    FROM payment_rows
"""

DIGITS_OR_ZERO = (
    f"SELECT row_id, {_fill_default_sql('dias_cotizados')} FROM payment_rows"
)

SCALE_IMPLIED_DECIMALS = f"""
    SELECT row_id,
        {_scale_decimal_sql("porcentaje", 10)} AS porcentaje,
        {_scale_decimal_sql("salario_diario", 100)} AS salario_diario,
        {_scale_decimal_sql("prima_riesgo", 100_000)} AS prima_riesgo,
        {_scale_decimal_sql("factor_ajuste", 1_000_000)} AS factor_ajuste
    FROM payment_rows
"""

DECODE_BASE62_AMOUNTS = """
    WITH decoded AS (
        SELECT *, list_transform(
            [unicode(cuota_b62[1]), unicode(cuota_b62[2]), unicode(cuota_b62[3])],
            lambda c: CASE WHEN c BETWEEN 48 AND 57 THEN c - 48
                           WHEN c BETWEEN 65 AND 90 THEN c - 65 + 10
                           WHEN c BETWEEN 97 AND 122 THEN c - 97 + 36 END) AS worth
        FROM payment_rows)
    SELECT row_id, cuota_b62,
        CAST(coalesce(3844 * worth[1] + 62 * worth[2] + worth[3], 0) * 0.01 AS DECIMAL(10, 2))
            AS cuota
    FROM decoded
"""

DEFAULT_INVALID_DATES = f"""
    SELECT row_id,
        CASE WHEN defaulted THEN '19000101' ELSE fec_ini_desc_info END AS fec_ini_desc_info,
        defaulted
    FROM (
        SELECT *, {parse_timestamp_sql("fec_ini_desc_info", "%Y%m%d", 1, 9999)} IS NULL AS defaulted
        FROM payment_rows)
"""

RULE_IMPACT_REPORT = "UNION ALL".join(f"""
    SELECT CAST(date_trunc('month', received_at) AS DATE) AS month, '{name}' AS field,
        count(*) AS total_rows, count(*) FILTER ({name} IS NULL) AS null_rows,
        count(*) FILTER ({condition}) AS replaced_rows, replaced_rows / total_rows AS replaced_share
    FROM payment_rows GROUP BY 1
    """ for name, (condition, _) in _DEFAULTS.items())

_AMOUNT = r"""try_cast(
    regexp_extract(replace(importe, ',', ''), '^ *(-?[0-9]{1,12}(\.[0-9][0-9]?)?) *$', 1)
    AS DECIMAL(14, 2))"""

RESENT_PAYMENTS = f"""
    SELECT row_id, cve_patron, periodo, cve_nss, copies, first_received_at, last_received_at,
        CAST({_AMOUNT} * (copies - 1) AS DECIMAL(38, 2)) AS overstated_by
    FROM (
        SELECT * EXCLUDE (row_id, received_at, source_name), min(row_id) AS row_id,
            count(*) AS copies, min(received_at) AS first_received_at,
            max(received_at) AS last_received_at
        FROM payment_rows GROUP BY ALL)
    WHERE copies > 1
"""

PAYMENTS_AGAINST_CREDITS = f"""
    WITH both_tables AS (
        SELECT cve_patron, periodo, credito, NULL AS amount, false AS is_payment FROM movements
        UNION ALL
        SELECT cve_patron, periodo, NULL, {_AMOUNT}, true FROM payment_rows),
    keyed AS (
        SELECT * REPLACE ({trimmed("cve_patron")} AS cve_patron, {trimmed("periodo")} AS periodo)
        FROM both_tables)
    SELECT cve_patron, periodo,
        CASE WHEN bool_and(is_payment) THEN 'payments_only'
             WHEN bool_or(is_payment) THEN 'both' ELSE 'movements_only' END AS status,
        count(DISTINCT credito) AS credits, count(*) FILTER (is_payment) AS payments,
        count(*) FILTER (is_payment AND amount IS NULL) AS unreadable,
        CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS paid
    FROM keyed WHERE cve_patron || periodo IS NOT NULL GROUP BY cve_patron, periodo
"""
