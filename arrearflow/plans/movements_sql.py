"""DuckDB SQL equivalents of the plans in `plans.movements`."""

from arrearflow.plans.common_sql import (
    CAPTURE_DATE,
    CAPTURE_TIME,
    CUTOFF_DATE,
    FIELDS,
    KEY_FIELDS,
    MOVEMENT_DATE,
    is_digits_sql,
    previous_district,
    previous_office,
)

_DATED_MOVEMENTS = f"""
    SELECT *, {MOVEMENT_DATE} AS moved_on FROM movements
    WHERE {is_digits_sql("credito")} AND moved_on IS NOT NULL
"""

CREDIT_CURRENT_STATE = f"""
    SELECT credito, tipo_registro, cve_patron, cve_delegacion, cve_subdelegacion,
        min(moved_on) OVER credit AS first_date, max(moved_on) OVER credit AS last_date,
        count(DISTINCT moved_on) OVER credit AS movement_days
    FROM ({_DATED_MOVEMENTS})
    WINDOW credit AS (PARTITION BY credito)
    QUALIFY row_number() OVER (credit ORDER BY fec_movto DESC, fec_carga DESC,
        tipo_registro DESC NULLS LAST, cve_patron DESC NULLS LAST,
        cve_delegacion DESC NULLS LAST, cve_subdelegacion DESC NULLS LAST) = 1
"""

CREDIT_TYPE_HISTORY = f"""
    WITH daily AS (
        SELECT credito, moved_on, max(tipo_registro) AS tipo_registro
        FROM ({_DATED_MOVEMENTS}) WHERE tipo_registro IS NOT NULL GROUP BY credito, moved_on),
    changes AS (
        SELECT * FROM daily QUALIFY tipo_registro IS DISTINCT FROM
            lag(tipo_registro) OVER (PARTITION BY credito ORDER BY moved_on))
    SELECT credito, CAST(row_number() OVER credit AS INTEGER) AS version, tipo_registro,
        moved_on AS valid_from, lead(moved_on) OVER credit AS valid_to
    FROM changes WINDOW credit AS (PARTITION BY credito ORDER BY moved_on)
"""

CUTOFF_CREDIT_CHANGES = f"""
    WITH present AS (
        SELECT DISTINCT credito, {CUTOFF_DATE} AS cutoff FROM movements
        WHERE {is_digits_sql("credito")} AND cutoff IS NOT NULL),
    classed AS (
        SELECT cutoff, cutoff = min(cutoff) OVER (PARTITION BY credito) AS is_new,
            EXISTS (FROM present o WHERE o.credito = p.credito
                AND o.cutoff = p.cutoff - INTERVAL 1 MONTH) AS continues,
            EXISTS (FROM present o WHERE o.credito = p.credito
                AND o.cutoff = p.cutoff + INTERVAL 1 MONTH) AS stays
        FROM present p)
    SELECT cutoff, count(*) AS credits, count(*) FILTER (is_new) AS new_credits,
        count(*) FILTER (continues) AS continuing_credits,
        count(*) FILTER (NOT is_new AND NOT continues) AS returning_credits,
        (SELECT count(*) FROM classed o
         WHERE o.cutoff = c.cutoff - INTERVAL 1 MONTH AND NOT o.stays) AS dropped_credits
    FROM classed c GROUP BY cutoff
"""

OFFICE_CODE_CHECK = """
    WITH named (role, district, office, cve_patron) AS (
        SELECT 'owner', cve_delegacion, cve_subdelegacion, cve_patron FROM movements
        UNION ALL
        SELECT 'user', cve_deleg_usuario, cve_subdel_usuario, cve_patron FROM movements)
    SELECT role, district, office, count(*) AS movement_rows,
        count(DISTINCT cve_patron) AS employers
    FROM named
    WHERE (length(district) = 2 AND length(office) = 2
        AND district || office IN (SELECT office_code FROM offices)) IS NOT TRUE
    GROUP BY ALL
"""

STALE_PREVIOUS_OFFICES = "UNION ALL".join(
    f"""
    SELECT cve_delegacion, cve_subdelegacion, '{name}' AS field, {name} AS stored,
        {rule("cve_delegacion", "cve_subdelegacion")} AS expected,
        count(*) AS movement_rows, max(fec_carga) AS last_loaded
    FROM movements WHERE {name} IS DISTINCT FROM expected GROUP BY ALL
    """
    for name, rule in {
        "cve_delegacion_ant": previous_district,
        "cve_subdelegacion_ant": previous_office,
        "cve_deleg_usuario_ant": previous_district,
        "cve_subdel_usuario_ant": previous_office,
    }.items()
)

PREVIOUS_OFFICE_ROLLUP = """
    SELECT
        CAST(3 - bit_count(grouping(cve_delegacion_ant, cve_subdelegacion_ant, anio_periodo))
            AS INTEGER) AS level,
        cve_delegacion_ant, cve_subdelegacion_ant, anio_periodo, count(*) AS movement_rows,
        count(DISTINCT credito) AS credits, count(DISTINCT cve_patron) AS employers
    FROM movements GROUP BY ROLLUP (cve_delegacion_ant, cve_subdelegacion_ant, anio_periodo)
"""

CROSS_OFFICE_CAPTURES = f"""
    SELECT cve_delegacion, cve_subdelegacion, cve_deleg_usuario, cve_subdel_usuario,
        count(*) AS captures, count(DISTINCT usuario) AS users,
        count(*) / sum(count(*)) OVER (PARTITION BY cve_delegacion, cve_subdelegacion)
            AS owner_share
    FROM (SELECT DISTINCT {FIELDS} FROM movements)
    WHERE cve_delegacion || cve_subdelegacion || cve_deleg_usuario || cve_subdel_usuario IS NOT NULL
    GROUP BY cve_delegacion, cve_subdelegacion, cve_deleg_usuario, cve_subdel_usuario
    QUALIFY cve_delegacion <> cve_deleg_usuario OR cve_subdelegacion <> cve_subdel_usuario
"""

MERGED_OFFICE_TOTALS = """
    WITH RECURSIVE walk (office_code, visited, target) AS (
        SELECT office_code, [office_code], merged_into FROM offices
        UNION ALL
        SELECT walk.office_code, list_append(visited, target), offices.merged_into
        FROM walk JOIN offices ON offices.office_code = target
        WHERE NOT list_contains(visited, target)),
    ends AS (
        SELECT office_code,
            CASE WHEN target IS NULL THEN 'resolved'
                 WHEN list_contains(visited, target) THEN 'loop' ELSE 'broken' END AS status,
            CASE WHEN target IS NULL THEN visited[-1] END AS current_code,
            CASE WHEN target IS NULL THEN CAST(len(visited) - 1 AS INTEGER) END AS hops,
            (SELECT count(*) FROM movements
             WHERE cve_delegacion || cve_subdelegacion = office_code) AS own_rows
        FROM walk QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY office_code))
    SELECT *, CASE WHEN status = 'resolved'
        THEN CAST(sum(own_rows) OVER (PARTITION BY current_code) AS BIGINT) END AS current_rows
    FROM ends
"""

TOP_EMPLOYERS_PER_OFFICE = """
    WITH complete AS (
        SELECT *, count(DISTINCT credito) OVER (PARTITION BY cve_delegacion, cve_subdelegacion)
            AS office_credits
        FROM movements
        WHERE cve_delegacion || cve_subdelegacion || cve_patron || credito IS NOT NULL)
    SELECT cve_delegacion, cve_subdelegacion,
        CAST(row_number() OVER (PARTITION BY cve_delegacion, cve_subdelegacion
            ORDER BY count(DISTINCT credito) DESC, cve_patron) AS INTEGER) AS place,
        cve_patron, count(DISTINCT credito) AS credits, credits / office_credits AS office_share
    FROM complete GROUP BY cve_delegacion, cve_subdelegacion, cve_patron, office_credits
    QUALIFY place <= 5
"""

LINKED_EMPLOYER_GROUPS = f"""
    WITH RECURSIVE holdings AS (
        SELECT DISTINCT cve_patron, credito FROM movements
        WHERE cve_patron IS NOT NULL AND {is_digits_sql("credito")}),
    links AS (
        SELECT DISTINCT a.cve_patron, b.cve_patron AS other
        FROM holdings a JOIN holdings b USING (credito)),
    reach AS (
        SELECT * FROM links
        UNION
        SELECT reach.cve_patron, links.other
        FROM reach JOIN links ON links.cve_patron = reach.other),
    members AS (SELECT cve_patron, min(other) AS group_id FROM reach GROUP BY cve_patron),
    sizes AS (
        SELECT group_id, count(DISTINCT cve_patron) AS group_employers,
            count(DISTINCT credito) AS group_credits
        FROM members JOIN holdings USING (cve_patron) GROUP BY group_id)
    SELECT * FROM members JOIN sizes USING (group_id)
"""

OPERATOR_SESSIONS = f"""
    WITH timed AS (
        SELECT usuario, credito, {CAPTURE_TIME} AS moment
        FROM (SELECT DISTINCT {FIELDS} FROM movements)
        WHERE usuario IS NOT NULL AND moment IS NOT NULL),
    breaks AS (
        SELECT *, moment - lag(moment) OVER (PARTITION BY usuario ORDER BY moment)
            > INTERVAL 30 MINUTE AS after_break
        FROM timed),
    numbered AS (
        SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY usuario ORDER BY moment) AS nth
        FROM breaks)
    SELECT usuario, min(moment) AS started_at, max(moment) AS ended_at, count(*) AS captures,
        count(DISTINCT credito) AS credits
    FROM numbered GROUP BY usuario, nth
"""

OFFICE_VOLUME_TREND = f"""
    WITH monthly_keys AS (
        SELECT DISTINCT {CUTOFF_DATE} AS cutoff, {KEY_FIELDS} FROM movements
        WHERE cutoff IS NOT NULL AND cve_delegacion || cve_subdelegacion IS NOT NULL),
    numbered AS (
        SELECT cve_delegacion, cve_subdelegacion,
            date_diff('month', min(cutoff) OVER (), cutoff) AS nth
        FROM monthly_keys),
    calendar AS (
        SELECT *, unnest(generate_series(0, (SELECT max(nth) FROM numbered))) AS nth
        FROM (SELECT DISTINCT cve_delegacion, cve_subdelegacion FROM numbered)),
    volumes AS (
        SELECT calendar.*, count(numbered.nth) AS volume
        FROM calendar NATURAL LEFT JOIN numbered GROUP BY ALL)
    SELECT cve_delegacion, cve_subdelegacion, CAST(count(*) AS INTEGER) AS months,
        CASE WHEN count(*) = 1 THEN 0 ELSE regr_slope(volume, nth) END AS slope,
        avg(volume) - slope * avg(nth) AS intercept,
        intercept + slope * count(*) AS forecast
    FROM volumes GROUP BY cve_delegacion, cve_subdelegacion
"""

# Input rows for `approx_capture_delay` and `late_capture_risk`, with their capture delay.
CAPTURE_DELAYS = f"""
    SELECT cve_delegacion, cve_subdelegacion, tipo_registro, {CAPTURE_DATE} AS captured_on,
        captured_on - {MOVEMENT_DATE} AS delay
    FROM movements WHERE delay IS NOT NULL
"""

# Per-user features scored by `operator_anomaly_scores`.
USER_TRAITS = f"""
    WITH captures AS (
        SELECT usuario, {CAPTURE_TIME} AS moment, coalesce(tipo_registro, '') AS kind,
            cve_delegacion || cve_subdelegacion <> cve_deleg_usuario || cve_subdel_usuario AS away
        FROM (SELECT DISTINCT {FIELDS} FROM movements) WHERE usuario IS NOT NULL),
    shares AS (
        SELECT *, count(*) OVER (PARTITION BY kind) / count(*) OVER () AS overall,
            count(*) OVER (PARTITION BY usuario, kind) / count(*) OVER (PARTITION BY usuario) AS own
        FROM captures)
    SELECT usuario, count(*) AS captures,
        count(moment) / nullif(count(DISTINCT CAST(moment AS DATE)), 0) AS captures_per_day,
        avg(CAST(hour(moment) NOT BETWEEN 7 AND 19 OR isodow(moment) > 5 AS INTEGER))
            AS off_hours_share,
        avg(CAST(away AS INTEGER)) AS other_offices_share,
        sqrt(greatest(1 - avg(sqrt(overall / own)), 0)) AS type_mix_distance
    FROM shares GROUP BY usuario
"""
