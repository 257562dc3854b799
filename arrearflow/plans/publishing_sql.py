"""DuckDB SQL equivalents of the plans in `plans.publishing`."""

import string

from arrearflow.layout import FINAL_COLUMNS
from arrearflow.plans.common_sql import (
    IS_BLANK_LINE,
    KEY_NAMES,
    STAGED_ROWS,
    split_delimited_sql,
    same,
    trimmed,
)

STAGE_AND_PUBLISH = f"""
    SELECT unnest(CASE WHEN received_at < '2023-07-01' THEN ['te'] ELSE ['lt', 'te'] END) AS layer,
        CAST(row_id AS VARCHAR) AS row_id,
        {trimmed("cve_patron")} AS cve_patron,
        {trimmed("cve_nss")} AS cve_nss,
        {trimmed("nombre_trabajador")} AS nombre_trabajador,
        {trimmed("folio_incapacidad")} AS folio_incapacidad,
        {trimmed("importe")} AS importe
    FROM payment_rows
"""

PUBLISH_BY_STATEMENT = f"""
    WITH staged AS ({STAGED_ROWS}),
    afterwards AS (
        SELECT *, false AS added FROM movements
        UNION ALL
        SELECT DISTINCT *, true
        FROM staged ANTI JOIN movements ON {same(KEY_NAMES, "staged", "movements")})
    SELECT anio_corte, mes_corte,
        count(*) FILTER (NOT added) AS rows_before,
        count(*) FILTER (added) AS rows_added,
        count(*) AS rows_after
    FROM afterwards GROUP BY ALL
"""

_LOWER_LINE = f"translate(line, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"

STAGED_HEADER_CHECK = f"""
    WITH filled AS (
        SELECT stage_id, line_no, {split_delimited_sql(_LOWER_LINE, "|")} AS cells
        FROM staged_lines WHERE NOT {IS_BLANK_LINE}),
    headers AS (SELECT stage_id, arg_min(cells, line_no) AS names FROM filled GROUP BY stage_id)
    SELECT stage_id,
        CASE WHEN names = {list(FINAL_COLUMNS)} THEN 'ok'
             WHEN list_sort(names) = {sorted(FINAL_COLUMNS)} THEN 'reordered'
             ELSE 'different' END AS status,
        CAST(coalesce(len(names), 0) AS INTEGER) AS header_columns,
        greatest(count(line_no) - 1, 0) AS data_rows,
        count(*) FILTER (len(cells) <> len(names)) AS ragged_rows
    FROM (SELECT DISTINCT stage_id FROM staged_lines)
    LEFT JOIN headers USING (stage_id) LEFT JOIN filled USING (stage_id)
    GROUP BY stage_id, names
"""

RUN_SELECT_STATEMENT = """
    SELECT zone_name, tipo_registro, count(*) AS movement_rows,
        count(DISTINCT cve_patron) AS employers, count(DISTINCT credito) AS credits
    FROM movements LEFT JOIN offices ON office_code = cve_delegacion || cve_subdelegacion
    GROUP BY ALL
"""
