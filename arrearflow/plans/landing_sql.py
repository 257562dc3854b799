"""DuckDB reference queries for `plans.landing`."""

from arrearflow.plans.common_sql import (
    IS_BLANK_LINE,
    CUTOFF_DATE,
    FIELDS,
    KEY_FIELDS,
    KEY_NAMES,
    LANDING_CTES,
    field,
    trimmed,
    values,
)

ROUTE_LANDING_FILES = f"""
    WITH {LANDING_CTES}
    SELECT file_id, file_name, route,
        CASE WHEN route = 'records' THEN anio_corte END AS anio_corte,
        CASE WHEN route = 'records' THEN mes_corte END AS mes_corte,
        CASE WHEN route = 'records' THEN {CUTOFF_DATE} IS NOT NULL END AS cutoff_ok,
        CAST(row_number() OVER (PARTITION BY file_name ORDER BY arrived_at, file_id) AS INTEGER)
            AS delivery_no
    FROM files
"""

SLUG_FILE_NAMES = r"""
    SELECT file_id, file_name,
        regexp_replace(
            translate(strip_accents(lower(file_name)), 'ªº', 'ao'), ' |[^\x00-\x7f]', '_', 'g'
        ) AS slug
    FROM landing_files
"""

DELIVERY_TIMELINESS = f"""
    WITH {LANDING_CTES},
    timed AS (
        SELECT {CUTOFF_DATE} AS cutoff, CAST(arrived_at AS DATE) - last_day(cutoff) AS waited,
            row_number() OVER (PARTITION BY file_name ORDER BY arrived_at) = 1 AS is_first
        FROM record_files)
    SELECT cutoff, count(*) FILTER (is_first) AS files,
        count(*) FILTER (is_first AND waited > 15) AS late_files,
        count(*) FILTER (NOT is_first) AS corrections, avg(waited) FILTER (is_first) AS mean_days,
        CAST(max(waited) AS INTEGER) AS settled_after_days
    FROM timed GROUP BY cutoff
"""

DUPLICATE_DELIVERIES = f"""
    WITH {LANDING_CTES},
    contents AS (
        SELECT file_id, list(line ORDER BY line_no) AS content FROM landing_lines GROUP BY file_id)
    SELECT file_id, file_name, first(file_id) OVER copies AS original_file_id,
        len(content) AS lines, file_name = first(file_name) OVER copies AS same_name
    FROM record_files JOIN contents USING (file_id)
    WINDOW copies AS (PARTITION BY content ORDER BY arrived_at, file_id)
    QUALIFY file_id <> original_file_id
"""

REDELIVERY_CHANGES = f"""
    WITH {LANDING_CTES},
    pairs AS (
        SELECT file_id,
            lag(file_id) OVER (PARTITION BY file_name ORDER BY arrived_at, file_id)
                AS previous_file_id
        FROM record_files QUALIFY previous_file_id IS NOT NULL),
    details AS (
        SELECT file_id AS of_file, substr(rec, 1, 51) AS record_key, substr(rec, 52, 20) AS detail
        FROM kept),
    earlier AS (SELECT * FROM pairs JOIN details ON of_file = previous_file_id),
    later AS (SELECT * FROM pairs JOIN details ON of_file = file_id)
    SELECT file_id, previous_file_id, record_key,
        CASE WHEN earlier.detail IS NULL THEN 'added'
             WHEN later.detail IS NULL THEN 'removed' ELSE 'changed' END AS change,
        earlier.detail AS old_detail, later.detail AS new_detail
    FROM earlier FULL JOIN later USING (file_id, previous_file_id, record_key)
    WHERE earlier.detail IS DISTINCT FROM later.detail
"""

CONTROL_TOTAL_RECONCILIATION = f"""
    WITH {LANDING_CTES},
    newest AS (
        SELECT stem, file_id AS record_file_id,
            (SELECT count(*) FROM records r WHERE r.file_id = f.file_id) AS landed
        FROM record_files f
        QUALIFY row_number() OVER (PARTITION BY stem ORDER BY arrived_at DESC, file_id DESC) = 1)
    SELECT stem, record_file_id, control_file_id, landed AS records, declared,
        landed - declared AS difference,
        CASE WHEN record_file_id IS NULL THEN 'no_record_file'
             WHEN control_file_id IS NULL THEN 'no_control_file'
             WHEN declared IS NULL THEN 'unreadable'
             WHEN landed = declared THEN 'match' ELSE 'mismatch' END AS status
    FROM newest FULL JOIN controls USING (stem)
"""

FILE_LOAD_BALANCE = f"""
    WITH {LANDING_CTES},
    versioned AS (
        SELECT file_id, line_no, rec,
            count(*) OVER (PARTITION BY file_id, substr(rec, 1, 51)) AS versions
        FROM records)
    SELECT file_id, file_name, count(line) AS lines, count(*) FILTER ({IS_BLANK_LINE}) AS blank_lines,
        count(rec) AS records,
        count(*) FILTER (length(rec) < 71) AS short_records,
        count(*) FILTER (length(rec) > 71) AS long_records,
        count(DISTINCT substr(rec, 1, 51)) AS kept,
        count(rec) - count(DISTINCT substr(rec, 1, 51)) AS superseded,
        coalesce(max(versions), 0) AS max_versions
    FROM record_files
    LEFT JOIN landing_lines USING (file_id) LEFT JOIN versioned USING (file_id, line_no)
    GROUP BY file_id, file_name
"""

SUPERSEDED_RECORDS = f"""
    WITH {LANDING_CTES}
    SELECT r.file_id, r.line_no, k.line_no AS kept_line_no,
        {trimmed(field("usuario", "r.rec"))} AS usuario,
        {trimmed(field("hora_captura", "r.rec"))} AS hora_captura,
        {trimmed(field("usuario", "k.rec"))} AS kept_usuario,
        {trimmed(field("hora_captura", "k.rec"))} AS kept_hora_captura,
        substr(r.rec, 1, 71) = substr(k.rec, 1, 71) AS identical
    FROM records r JOIN kept k
      ON k.file_id = r.file_id AND substr(k.rec, 1, 51) = substr(r.rec, 1, 51)
    WHERE r.line_no <> k.line_no
"""

PADDING_KEY_COLLISIONS = f"""
    WITH {LANDING_CTES}
    SELECT file_id, {values(KEY_NAMES)}, count(DISTINCT substr(rec, 1, 51)) AS raw_keys,
        count(*) AS records, max(line_no) AS last_line_no
    FROM records GROUP BY ALL HAVING raw_keys > 1
"""

FREQUENT_EMPLOYERS = f"""
    WITH {LANDING_CTES}
    SELECT cve_patron, count(*) AS records, CAST(sum(count(*)) OVER () AS BIGINT) AS total_records
    FROM (SELECT {values(["cve_patron"])} FROM records) WHERE cve_patron IS NOT NULL
    GROUP BY cve_patron QUALIFY 200 * count(*) >= total_records
"""

# The exact counts that `approx_distinct_credits` estimates.
EXACT_DISTINCT_CREDITS = f"""
    WITH {LANDING_CTES}
    SELECT 2 - bit_count(grouping(anio_corte, mes_corte)) AS level, anio_corte, mes_corte,
        count(*) AS records,
        count(DISTINCT {trimmed(field("credito"))}) AS credits,
        count(DISTINCT {trimmed(field("cve_patron"))}) AS employers
    FROM records GROUP BY ROLLUP (anio_corte, mes_corte)
"""

# The population that `office_review_sample` samples from.
REVIEW_POPULATION = f"""
    WITH {LANDING_CTES}
    SELECT file_id, line_no, {values(["cve_delegacion"])}, line,
        count(*) OVER (PARTITION BY cve_delegacion) AS stratum_size
    FROM kept ORDER BY file_id, line_no
"""

LANDING_FINAL_RECONCILIATION = f"""
    WITH {LANDING_CTES},
    sides AS (
        SELECT *, [cve_deleg_usuario, cve_subdel_usuario, usuario, hora_captura] AS detail
        FROM (
            SELECT true AS is_landed, anio_corte, mes_corte, {values()} FROM kept
            UNION ALL SELECT false, anio_corte, mes_corte, {FIELDS} FROM movements)),
    keys AS (
        SELECT anio_corte, mes_corte,
            coalesce(list(detail ORDER BY detail) FILTER (is_landed), []) AS landed,
            coalesce(list(detail ORDER BY detail) FILTER (NOT is_landed), []) AS stored
        FROM sides GROUP BY anio_corte, mes_corte, {KEY_FIELDS})
    SELECT anio_corte, mes_corte,
        CASE WHEN stored = [] THEN 'missing' WHEN landed = [] THEN 'extra'
             WHEN NOT (list_has_all(landed, stored) AND list_has_all(stored, landed)) THEN 'changed'
             WHEN landed IS DISTINCT FROM stored THEN 'count_differs' ELSE 'equal' END AS status,
        count(*) AS record_keys, CAST(sum(len(landed)) AS BIGINT) AS landed_rows,
        CAST(sum(len(stored)) AS BIGINT) AS final_rows
    FROM keys GROUP BY ALL
"""
