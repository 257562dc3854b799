"""DuckDB SQL equivalents of the plans in `plans.tables`."""

from arrearflow.layout import FINAL_COLUMNS
from arrearflow.sources.tables import SCHEMAS

DESCRIBE_TABLES = "UNION ALL".join(f"""
    SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS row_count,
        CAST(count(*) AS INTEGER) AS column_count,
        CAST(count(*) FILTER (column_type = 'VARCHAR') AS INTEGER) AS text_columns,
        string_agg(lower(column_name), ',') AS column_names
    FROM (DESCRIBE {name})
    """ for name in SCHEMAS)

MOVEMENT_FIELD_PROFILE = "UNION ALL".join(f"""
    SELECT '{name}' AS column_name, (SELECT count(*) - count({name}) FROM movements) AS null_rows,
        count(*) AS distinct_values, min(cell) AS min_value, max(cell) AS max_value,
        CAST(max(length(cell)) AS INTEGER) AS max_length,
        first(cell ORDER BY n DESC, cell) AS top_value, coalesce(max(n), 0) AS top_rows
    FROM (SELECT {name} AS cell, count(*) AS n FROM movements WHERE cell IS NOT NULL GROUP BY cell)
    """ for name in FINAL_COLUMNS)

ENUMERATE_ROWS = """
    SELECT file_id, line_no, line,
        CAST(row_number() OVER (ORDER BY file_id, line_no) AS VARCHAR) AS row_no
    FROM landing_lines
"""

RENAME_BY_POSITION = """
    SELECT m.cve_patron AS r_cve_patron, m.credito AS cve_credito, m.fec_movto AS fec_captura,
        m.fec_captura AS fec_movto, m.usuario
    FROM movements m
"""

TYPED_TABLE_UNION = """
    SELECT nom_proceso AS proceso, des_estatus AS codigo, des_capa = 'te' AS capa_final, num_error,
        CAST(num_registros AS DOUBLE) AS registros
    FROM audit_log
    UNION ALL
    SELECT process_name, error_code, starts_with(target_table, 'te'), NULL, NULL FROM step_results
"""
