"""DuckDB reference queries for `plans.audit`."""

from arrearflow.plans.common_sql import LANDING_CTES

_ENTRIES = (
    "(SELECT * FROM audit_log QUALIFY id = min(id) OVER (PARTITION BY nom_grupo))"
)

_STEPS = """(
    SELECT DISTINCT *, coalesce(error_text, '') <> '' AS failed
    FROM step_results LEFT JOIN error_types USING (error_code))"""

NEWEST_AUDIT_ROWS = "SELECT * FROM audit_log ORDER BY id DESC LIMIT 100"

AUDIT_RUN_SUMMARY = f"""
    SELECT fec_inicio, count(*) AS steps, count(*) FILTER (des_estatus = 'ERROR') AS errors,
        count(DISTINCT nom_tabla) FILTER (des_capa = 'te' AND des_estatus = 'OK') AS final_tables,
        max(fec_fin) AS ended_at,
        (epoch_us(ended_at) - epoch_us(fec_inicio)) / 3600e6 AS hours,
        ended_at >= fec_inicio + INTERVAL 717 MINUTE AS overdue,
        first(des_error ORDER BY fec_fin, id) FILTER (des_estatus = 'ERROR') AS first_error
    FROM {_ENTRIES} GROUP BY fec_inicio
"""

AUDIT_TABLE_GROWTH = f"""
    SELECT id, nom_tabla, fec_fin, num_registros,
        num_registros - lag(num_registros) OVER (PARTITION BY nom_tabla ORDER BY fec_fin, id)
            AS rows_added,
        rows_added < 0 AS shrank
    FROM {_ENTRIES} WHERE des_capa = 'te' AND des_estatus = 'OK' AND num_registros IS NOT NULL
"""

AUDIT_FAILURE_STREAKS = f"""
    WITH ordered AS (
        SELECT *, lead(fec_fin) OVER scope AS next_at, row_number() OVER scope AS place,
            count(*) FILTER (des_estatus <> 'ERROR') OVER scope AS streak
        FROM {_ENTRIES}
        WINDOW scope AS (PARTITION BY nom_tabla, des_capa ORDER BY fec_fin, id))
    SELECT nom_tabla, des_capa, first(id ORDER BY place) AS first_id, count(*) AS failures,
        min(fec_fin) AS started_at, max(fec_fin) AS last_failed_at,
        last(next_at ORDER BY place) AS recovered_at
    FROM ordered WHERE des_estatus = 'ERROR'
    GROUP BY nom_tabla, des_capa, streak HAVING count(*) >= 2
"""

UNFINISHED_PUBLISHES = f"""
    WITH followed AS (
        SELECT *, lead(des_capa) OVER run AS next_layer, lead(des_estatus) OVER run AS next_status,
            lead(des_error) OVER run AS next_error
        FROM {_ENTRIES} WHERE des_capa IN ('lt', 'te')
        WINDOW run AS (PARTITION BY fec_inicio, nom_tabla ORDER BY fec_fin, id))
    SELECT id, fec_inicio, nom_tabla, num_registros AS staged_rows,
        CASE WHEN next_layer = 'te' THEN 'final_failed' ELSE 'stopped' END AS reason,
        CASE WHEN next_layer = 'te' THEN next_error END AS final_error
    FROM followed
    WHERE des_capa = 'lt' AND des_estatus = 'OK'
      AND (next_layer = 'te' AND next_status = 'OK') IS NOT TRUE
"""

MONTHLY_ERROR_COUNTS = f"""
    WITH monthly AS (
        SELECT *, CAST(date_trunc('month', step_started_at) AS DATE) AS month,
            count(*) OVER (PARTITION BY month, process_name) AS steps
        FROM {_STEPS})
    SELECT month, process_name,
        CASE WHEN error_label IS NULL THEN 'unknown' ELSE error_code END AS kind, error_label,
        count(*) AS failures, count(DISTINCT run_id) AS runs, count(*) / max(steps) AS failure_share
    FROM monthly WHERE failed GROUP BY ALL
"""

PARSE_EXCEPTION_TEXT = r"""
    SELECT DISTINCT step_id,
        contains(exception_text, '[') AND contains(exception_text, '(') AS parsed,
        CASE WHEN parsed THEN replace(regexp_extract(exception_text, '\[([^\[\]]*)', 1), '''', '')
             ELSE '0' END AS code,
        CASE WHEN parsed THEN replace(regexp_extract(exception_text, '\(([^(,]*)', 1), '''', '')
             ELSE exception_text END AS message
    FROM step_results WHERE exception_text IS NOT NULL
"""

# The next three queries omit non-deterministic columns: the random ID, login and current time.

_OUTCOME = """
    step_id, 7 AS id_proceso, run_started_at AS fec_inicio, step_started_at AS fec_proceso_inicio,
    step_ended_at AS fec_proceso_fin, try_cast(error_code[1] AS INTEGER) AS num_error,
    CASE WHEN failed THEN substr(error_label || '-' || error_text, 1, 149) ELSE '' END AS des_error,
    0 AS num_advertencia, '' AS des_advertencia,
    CASE WHEN failed THEN 'ERROR' ELSE 'OK' END AS des_estatus
"""

TABLE_STEP_ENTRIES = f"""
    SELECT {_OUTCOME}, split_part(target_table, '.', 2) AS nom_tabla, 'cobranza' AS nom_fuente,
        process_name || '-' || nom_tabla AS nom_proceso, nom_proceso AS des_proceso,
        substr(target_table, 1, 2) AS des_capa,
        CASE nom_tabla WHEN 'movements' THEN (SELECT count(*) FROM movements)
                       WHEN 'payment_rows' THEN (SELECT count(*) FROM payment_rows)
                       ELSE (SELECT count(*) FROM staged_lines) END AS num_registros
    FROM {_STEPS}
    WHERE len(string_split(target_table, '.')) = 2 AND des_capa IN ('lt', 'te')
      AND nom_tabla IN ('movements', 'payment_rows', 'staged_lines')
      AND num_error IS NOT NULL AND des_error IS NOT NULL
"""

EARLY_STEP_ENTRIES = f"""
    SELECT {_OUTCOME}, process_name AS nom_tabla, source_name AS nom_fuente,
        process_name AS nom_proceso, step_name AS des_proceso, 'la' AS des_capa,
        CAST(0 AS BIGINT) AS num_registros
    FROM {_STEPS}
    WHERE target_table IS NULL AND num_error IS NOT NULL AND des_error IS NOT NULL
"""

LEDGER_ENTRIES = f"""
    WITH {LANDING_CTES},
    added AS (
        SELECT file_id, (SELECT count(*) FROM kept WHERE kept.file_id = f.file_id) AS size
        FROM record_files f),
    steps (file_id, des_capa, nom_tabla, size) AS (
        SELECT file_id, 'lt', 'movimientos', size FROM added
        UNION ALL
        SELECT file_id, 'te', 'movimientos', sum(size) OVER (ORDER BY file_id) FROM added
        UNION ALL
        SELECT file_id, 'te', 'cifras', row_number() OVER (ORDER BY file_id)
        FROM files WHERE route = 'control')
    SELECT file_id, des_capa, nom_tabla, 'carga-' || nom_tabla AS nom_proceso, 7 AS id_proceso,
        'cobranza' AS nom_fuente, CAST(size AS BIGINT) AS num_registros, 0 AS num_error,
        'OK' AS des_estatus
    FROM steps
"""

# The failures that `error_code_classifier` uses for training or prediction.
CLASSIFIED_FAILURES = f"""
    SELECT step_id, error_code, error_text, coalesce(error_label, '') <> '' AS labelled,
        labelled AND step_started_at < '2024-01-01' AS trained_on
    FROM {_STEPS} WHERE failed
"""

AUDIT_TABLE_APPEND = f"""
    SELECT id, nom_tabla, des_capa, fec_inicio, fec_proceso_inicio, num_registros, num_error,
        des_error, des_estatus
    FROM audit_log
    UNION ALL
    SELECT (SELECT coalesce(max(id), 0) FROM audit_log)
            + row_number() OVER (ORDER BY step_started_at, step_id),
        coalesce(string_split(target_table, '.')[2], process_name),
        coalesce(left(target_table, 2), 'la'), run_started_at, step_started_at,
        CASE string_split(target_table, '.')[2]
            WHEN 'movements' THEN (SELECT count(*) FROM movements)
            WHEN 'payment_rows' THEN (SELECT count(*) FROM payment_rows)
            WHEN 'staged_lines' THEN (SELECT count(*) FROM staged_lines) ELSE 0 END,
        try_cast(left(error_code, 1) AS INTEGER),
        CASE WHEN failed THEN substr(error_label || '-' || error_text, 1, 149) ELSE '' END,
        CASE WHEN failed THEN 'ERROR' ELSE 'OK' END
    FROM {_STEPS}
    WHERE regexp_matches(error_code, '^[0-9]') AND (error_label IS NOT NULL OR NOT failed)
        AND (target_table IS NULL OR regexp_full_match(
            target_table, '(lt|te)[^.]*[.](movements|payment_rows|staged_lines)'))
"""
