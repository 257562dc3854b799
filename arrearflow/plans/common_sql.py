"""DuckDB SQL fragments shared by the reference queries."""

from __future__ import annotations

from collections.abc import Iterable

from arrearflow.layout import FINAL_COLUMNS

LOAD_TIME_SQL = "'2024-08-01 00:00:00.000000'"

# Start and end position of each field (1-based, inclusive). Defined independently of the layout
# to cross-check it.
FIELD_SPANS = {
    "cve_patron": (1, 8),
    "cve_modalidad": (9, 10),
    "periodo": (11, 16),
    "credito": (17, 25),
    "fec_movto": (26, 35),
    "tipo_registro": (36, 37),
    "fec_captura": (38, 47),
    "cve_delegacion": (48, 49),
    "cve_subdelegacion": (50, 51),
    "cve_deleg_usuario": (52, 53),
    "cve_subdel_usuario": (54, 55),
    "usuario": (56, 63),
    "hora_captura": (64, 71),
}
KEY_NAMES = list(FIELD_SPANS)[:9]
FIELDS = ", ".join(FIELD_SPANS)
KEY_FIELDS = ", ".join(KEY_NAMES)


def trimmed(text: str) -> str:
    """Build SQL that trims whitespace and converts an empty string to null."""
    return f"nullif(trim({text}, e' \\t\\r\\n'), '')"


def is_digits_sql(text: str) -> str:
    """Build a predicate that checks whether `text` consists of one or more ASCII digits."""
    return f"regexp_full_match({text}, '[0-9]+')"


def field(name: str, record: str = "rec") -> str:
    """Build SQL that extracts an untrimmed field from a fixed-width record."""
    start, end = FIELD_SPANS[name]
    return f"substr({record}, {start}, {end - start + 1})"


def values(names: Iterable[str] = FIELD_SPANS) -> str:
    """Build a select list of trimmed fields from `rec`, aliased by field name."""
    return ", ".join(f"{trimmed(field(name))} AS {name}" for name in names)


def parse_timestamp_sql(
    text: str, pattern: str, min_year: int = 1900, max_year: int = 2099
) -> str:
    """Build SQL that strictly parses `text` as a timestamp.

    The result is null unless the value round-trips through `pattern` and its year is in range.
    """
    parsed = f"try_strptime({text}, '{pattern}')"
    return f"""CASE WHEN strftime({parsed}, '{pattern}') = {text}
        AND year({parsed}) BETWEEN {min_year} AND {max_year} THEN {parsed} END"""


def parse_date_sql(text: str, pattern: str) -> str:
    """Build SQL that parses `text` as a date, requiring an exact match with `pattern`."""
    return f"CAST({parse_timestamp_sql(text, pattern)} AS DATE)"


def split_delimited_sql(line: str, delimiter: str) -> str:
    """Build SQL that splits a delimited line into a list of values."""
    quoted_pattern = r'"(?:[^"\\]|\\.)*"'
    return rf"""list_transform(
        regexp_extract_all({line} || '{delimiter}', '({quoted_pattern}|[^{delimiter}]*)[{delimiter}]', 1),
        lambda v: nullif(CASE WHEN regexp_full_match(v, '{quoted_pattern}')
            THEN regexp_replace(substr(v, 2, length(v) - 2), '\\(["\\])', '\1', 'g')
            ELSE v END, ''))"""


def same(names: Iterable[str], left: str, right: str) -> str:
    """Build a null-safe join condition between `left` and `right` on the named columns."""
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in names
    )


def previous_district(district: str, office: str) -> str:
    """Build SQL that maps an office to its district before the reorganisation."""
    return f"""CASE
        WHEN {district} = '39' AND {office} IN ('11', '16', '54') THEN '35'
        WHEN {district} = '39' AND {office} IN ('56', '57') THEN '36'
        WHEN {district} = '40' AND {office} IN ('01', '06', '58') THEN '37'
        WHEN {district} = '40' AND {office} IN ('11', '54') THEN '38'
        ELSE {district} END"""


def previous_office(district: str, office: str) -> str:
    """Build SQL that maps an office to its code before the reorganisation."""
    return (
        f"CASE WHEN {district} = '40' AND {office} = '58' THEN '54' ELSE {office} END"
    )


IS_BLANK_LINE = r"regexp_full_match(line, '[ \t]*')"
CUTOFF_DATE = parse_date_sql("(anio_corte || '-' || mes_corte)", "%Y-%m")
MOVEMENT_DATE = parse_date_sql("fec_movto", "%Y-%m-%d")
CAPTURE_DATE = parse_date_sql("fec_captura", "%d/%m/%Y")
CAPTURE_TIME = parse_timestamp_sql(
    "(fec_captura || ' ' || hora_captura)", "%d/%m/%Y %H:%M:%S"
)
TOTAL_TEXT = "trim(replace(line, 'REG. ESC EN ARCH   :', ''), ' ')"

# Common table expressions over the landing tables.
LANDING_CTES = rf"""
    files AS (
        SELECT *,
            CASE WHEN right(file_name, 4) NOT IN ('.txt', '.TXT') THEN 'ignored'
                 WHEN starts_with(file_name, 'EACEMEX_') THEN 'records'
                 ELSE 'control' END AS route,
            {trimmed("substr(split_part(file_name, '_', 2), 1, 4)")} AS anio_corte,
            {trimmed("substr(split_part(file_name, '_', 2), 5, 2)")} AS mes_corte,
            CASE WHEN contains(file_name, '_')
                 THEN regexp_extract(file_name, '(?s)_(.*)....$', 1) END AS stem
        FROM landing_files),
    record_files AS (SELECT * FROM files WHERE route = 'records'),
    records AS (
        SELECT *,
            CASE WHEN regexp_full_match(line, '"[^"\\]*"') THEN substr(line, 2, length(line) - 2)
                 ELSE split_part(line, ',', 1) END AS rec
        FROM landing_lines JOIN record_files USING (file_id)
        WHERE NOT {IS_BLANK_LINE}),
    kept AS (
        SELECT * FROM records
        QUALIFY line_no = max(line_no) OVER (PARTITION BY file_id, substr(rec, 1, 51))),
    controls AS (
        SELECT stem, files.file_id AS control_file_id,
            CASE WHEN regexp_full_match({TOTAL_TEXT}, '[0-9]{{1,18}}')
                 THEN try_cast({TOTAL_TEXT} AS BIGINT) END AS declared
        FROM files LEFT JOIN landing_lines l ON l.file_id = files.file_id AND line_no = 4
        WHERE route = 'control' AND stem IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY stem ORDER BY arrived_at DESC, files.file_id DESC) = 1)
"""

# Data rows from the staged files, with columns mapped by position.
STAGED_ROWS = f"""
    SELECT {", ".join(f"cells[{pos}] AS {name}" for pos, name in enumerate(FINAL_COLUMNS, 1))}
    FROM (
        SELECT {split_delimited_sql("line", "|")} AS cells FROM staged_lines WHERE NOT {IS_BLANK_LINE}
        QUALIFY line_no > min(line_no) OVER (PARTITION BY stage_id))
"""
