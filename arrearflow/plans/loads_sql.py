"""DuckDB reference queries for `plans.loads`."""

from arrearflow.layout import FINAL_COLUMNS
from arrearflow.plans.common_sql import (
    CAPTURE_DATE,
    CAPTURE_TIME,
    CUTOFF_DATE,
    FIELDS,
    KEY_FIELDS,
    KEY_NAMES,
    LANDING_CTES,
    LOAD_TIME_SQL,
    MOVEMENT_DATE,
    is_digits_sql,
    field,
    same,
    trimmed,
    parse_date_sql,
    parse_timestamp_sql,
    values,
)

CAPPED_RECORD_LOAD = f"""
    WITH {LANDING_CTES},
    numbered AS (
        SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS record_no
        FROM records)
    SELECT file_id, record_no, {values()}
    FROM numbered WHERE record_no <= 1000
    QUALIFY record_no = max(record_no) OVER (PARTITION BY file_id, substr(rec, 1, 51))
"""

RECORD_LOAD_RESUME = f"""
    WITH {LANDING_CTES}
    SELECT file_id, line_no, anio_corte, mes_corte, {values()} FROM kept
"""

REDELIVERED_FILE_REPLACE = f"""
    WITH {LANDING_CTES}
    SELECT file_name, file_id, line_no, {values()}
    FROM kept
    WHERE file_id IN (
        SELECT arg_max(file_id, (arrived_at, file_id)) FROM record_files GROUP BY file_name)
"""

CONTROL_GATED_PUBLISH = f"""
    WITH {LANDING_CTES},
    counted AS (SELECT file_id, count(*) AS landed FROM records GROUP BY file_id)
    SELECT file_id, line_no, control_file_id, {values()}
    FROM kept JOIN counted USING (file_id) JOIN controls USING (stem)
    WHERE landed = declared
"""

RECORD_QUARANTINE = f"""
    WITH {LANDING_CTES}
    SELECT file_id, line_no, line, concat_ws(',',
        CASE WHEN length(rec) <> 71 THEN 'length' END,
        CASE WHEN {trimmed(field("cve_patron"))} IS NULL THEN 'employer' END,
        CASE WHEN {is_digits_sql(trimmed(field("credito")))} IS NOT TRUE THEN 'credit' END,
        CASE WHEN {parse_date_sql(field("periodo"), "%Y%m")} IS NULL THEN 'period' END,
        CASE WHEN {parse_date_sql(field("fec_movto"), "%Y-%m-%d")} IS NULL THEN 'movement_date' END,
        CASE WHEN {parse_date_sql(field("fec_captura"), "%d/%m/%Y")} IS NULL THEN 'capture_date' END,
        CASE WHEN {parse_timestamp_sql(field("hora_captura"), "%H:%M:%S")} IS NULL THEN 'capture_time' END,
        CASE WHEN substr(rec, 48, 4) NOT IN (SELECT office_code FROM offices) THEN 'office' END
    ) AS reasons
    FROM records WHERE reasons <> ''
"""

CUTOFF_MONTH_RELOAD = f"""
    WITH {LANDING_CTES}
    SELECT anio_corte, mes_corte, {values()}, {LOAD_TIME_SQL} AS fec_carga FROM kept
    UNION ALL
    SELECT anio_corte, mes_corte, {FIELDS}, fec_carga
    FROM movements ANTI JOIN kept ON {same(["anio_corte", "mes_corte"], "movements", "kept")}
"""

MOVEMENTS_UPSERT = f"""
    WITH {LANDING_CTES},
    landed AS (
        SELECT {FIELDS} FROM (SELECT arrived_at, file_id, line_no, {values()} FROM records)
        QUALIFY row_number() OVER (
            PARTITION BY {KEY_FIELDS} ORDER BY arrived_at DESC, file_id DESC, line_no DESC) = 1)
    SELECT landed.*, {LOAD_TIME_SQL} AS fec_carga,
        CASE WHEN movements.fec_carga IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM landed LEFT JOIN movements ON {same(KEY_NAMES, "movements", "landed")}
    UNION ALL
    SELECT {FIELDS}, fec_carga, 'unchanged'
    FROM movements ANTI JOIN landed ON {same(KEY_NAMES, "movements", "landed")}
"""

MOVEMENTS_DEDUPLICATE = f"""
    SELECT {FIELDS}, anio_corte, mes_corte, min(fec_carga) AS fec_carga,
        count(*) AS copies, count(DISTINCT fec_carga) AS loads
    FROM movements GROUP BY ALL
"""

EXPORT_PIPE_FILES = rf"""
    SELECT anio_corte, mes_corte, array_to_string(list_transform(
        [{", ".join(map(trimmed, FINAL_COLUMNS))}],
        lambda v: CASE WHEN regexp_matches(v, '[|"\r\n]')
            THEN '"' || replace(replace(v, '\', '\\'), '"', '\"') || '"'
            ELSE coalesce(v, '') END), '|') AS line
    FROM movements
"""

TYPED_MOVEMENTS_TABLE = f"""
    SELECT cve_patron, credito, tipo_registro, cve_delegacion, usuario,
        {parse_date_sql("periodo", "%Y%m")} AS period_start,
        {CUTOFF_DATE} AS cutoff_start,
        {MOVEMENT_DATE} AS movement_date,
        {CAPTURE_DATE} AS capture_date,
        {CAPTURE_TIME} AS captured_at,
        CAST(capture_date - movement_date AS INTEGER) AS delay_days
    FROM movements
"""

LOAD_ROLLBACK = f"""
    SELECT CASE WHEN fec_carga >= '2022-07-06' AND fec_carga < '2022-09-06'
                THEN 'withdrawn' ELSE 'final' END AS place,
        fec_carga, anio_corte, mes_corte, {FIELDS}
    FROM movements
"""

MONTH_END_CLOSE = f"""
    WITH {LANDING_CTES},
    adopted AS (SELECT anio_corte, mes_corte, {FIELDS} FROM movements),
    ends AS (
        SELECT arg_min(file_id, (arrived_at, file_id)) AS oldest,
            arg_max(file_id, (arrived_at, file_id)) AS newest
        FROM record_files GROUP BY file_name),
    landed AS (
        FROM adopted UNION ALL
        SELECT anio_corte, mes_corte, {values()} FROM kept JOIN ends ON file_id = oldest),
    replaced AS (
        FROM adopted UNION ALL
        SELECT anio_corte, mes_corte, {values()} FROM kept JOIN ends ON file_id = newest)
    SELECT stage, anio_corte, mes_corte, count(*) AS table_rows,
        count(DISTINCT ({KEY_FIELDS})) AS distinct_keys,
        count(DISTINCT ({FIELDS})) AS distinct_records
    FROM (
        SELECT 'adopted' AS stage, * FROM adopted
        UNION ALL SELECT 'landed', * FROM landed
        UNION ALL SELECT 'resumed', * FROM landed
        UNION ALL SELECT 'replaced', * FROM replaced
        UNION ALL SELECT DISTINCT 'deduplicated', * FROM replaced)
    GROUP BY ALL
"""
