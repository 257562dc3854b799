"""DuckDB SQL batch queries equivalent to the final results of `plans.streams`."""

from arrearflow.plans.common_sql import (
    CAPTURE_TIME,
    LANDING_CTES,
    is_digits_sql,
    values,
)
from arrearflow.plans.payments_sql import DECODE_BASE62_AMOUNTS

_CAPTURES = f"""(
    SELECT *, {CAPTURE_TIME} AS captured_at FROM (SELECT *, {values()} FROM records)
    WHERE captured_at IS NOT NULL)"""

STREAM_RECORD_LOAD = f"""
    WITH {LANDING_CTES}
    SELECT file_id, line_no, anio_corte, mes_corte, {values()} FROM kept
"""

STREAM_CREDIT_STATE = f"""
    WITH {LANDING_CTES}
    SELECT credito, captured_at, file_id, line_no, cve_patron, tipo_registro, usuario,
        count(*) OVER (PARTITION BY credito) AS records
    FROM {_CAPTURES} WHERE {is_digits_sql("credito")}
    QUALIFY row_number() OVER (
        PARTITION BY credito ORDER BY captured_at DESC, file_id DESC, line_no DESC) = 1
"""

STREAM_CONTROL_RECONCILIATION = f"""
    WITH {LANDING_CTES}
    SELECT file_id, file_name, count(*) AS received, declared,
        CASE WHEN declared IS NULL THEN 'waiting' WHEN received < declared THEN 'short'
             WHEN received = declared THEN 'complete' ELSE 'over' END AS status
    FROM records LEFT JOIN controls USING (stem) GROUP BY file_id, file_name, declared
"""

STREAM_HOURLY_CAPTURES = f"""
    WITH {LANDING_CTES}
    SELECT date_trunc('hour', captured_at) AS hour_start, cve_delegacion,
        count(DISTINCT substr(rec, 1, 71)) AS captures
    FROM {_CAPTURES} GROUP BY ALL
"""

STREAM_STEP_ALERTS = """
    WITH windowed AS (
        SELECT *, time_bucket(INTERVAL 6 HOUR, step_ended_at)
            - unnest([0, 6, 12, 18]) * INTERVAL 1 HOUR AS window_start
        FROM (SELECT DISTINCT * FROM step_results) WHERE step_ended_at IS NOT NULL)
    SELECT window_start, process_name, count(*) FILTER (error_text <> '') AS failures,
        count(*) AS steps, max(step_ended_at) FILTER (error_text <> '') AS last_failed_at
    FROM windowed GROUP BY ALL HAVING failures >= 3
"""

STREAM_PAYMENT_TOTALS = f"""
    SELECT CAST(received_at AS DATE) AS day,
        CASE WHEN cve_delegacion = '0' THEN '99' ELSE cve_delegacion END AS district,
        count(*) AS payments,
        count(*) FILTER (regexp_matches(p.cuota_b62, '^[0-9A-Za-z]{{3}}') IS NOT TRUE)
            AS undecodable,
        CAST(sum(cuota) AS DECIMAL(20, 2)) AS fees
    FROM payment_rows p JOIN ({DECODE_BASE62_AMOUNTS}) USING (row_id) GROUP BY ALL
"""
