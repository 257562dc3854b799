"""Helpers for building small test inputs and comparing results against DuckDB."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arrearflow.layout import FINAL_COLUMNS, LOAD_TIME_COLUMNS, MOVEMENT_LAYOUT
from arrearflow.sinks import tables as table_sinks
from arrearflow.sources.landing import Landing
from arrearflow.sources.tables import SCHEMAS, table_path

# Make small inputs use the same execution paths as large ones: no automatic broadcast joins,
# split input files, and no coalescing of shuffle partitions. The time zone has a daylight
# saving gap in spring, which must not affect any result.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "16384",
    "spark.sql.files.openCostInBytes": "512",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}

# A valid record. Like all names and numbers in these tests, it is synthetic.
VALID_RECORD_FIELDS = {
    "cve_patron": "A0000001",
    "cve_modalidad": "10",
    "periodo": "202212",
    "credito": "100000001",
    "fec_movto": "2023-01-10",
    "tipo_registro": "01",
    "fec_captura": "12/01/2023",
    "cve_delegacion": "39",
    "cve_subdelegacion": "11",
    "cve_deleg_usuario": "39",
    "cve_subdel_usuario": "11",
    "usuario": "USER1",
    "hora_captura": "10:00:00",
}


def record(**overrides: str) -> str:
    """Build a fixed-width line from the valid record, applying field overrides."""
    fields = VALID_RECORD_FIELDS | overrides
    return "".join(
        fields[name].ljust(width) for name, width in MOVEMENT_LAYOUT.widths.items()
    )


def make_movement(**overrides: str | None) -> dict[str, str | None]:
    """Build a final-table row from the valid record, applying column overrides."""
    row = (
        dict.fromkeys(FINAL_COLUMNS)
        | VALID_RECORD_FIELDS
        | {"anio_corte": "2023", "mes_corte": "01"}
    )
    return (
        row | dict.fromkeys(LOAD_TIME_COLUMNS, "2023-02-01 00:00:00.000000") | overrides
    )


def make_control_lines(total: object) -> list[str]:
    """Build the lines of a control file that declares `total` as its record count."""
    return ["title", "", "date", f"REG. ESC EN ARCH   :  {total} "]


def make_arrow_table(rows: Sequence[dict | tuple], schema: str) -> pa.Table:
    """Build an Arrow table from rows. `schema` is a Spark DDL string or a known table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def write_tables(directory: Path, tables: dict[str, Sequence[dict | tuple]]) -> str:
    """Write Parquet tables from `{name: rows}` to a data directory and return its path."""
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, name),
            table_path(str(directory), name),
            row_group_size=200,
        )
    return str(directory)


def write_files(directory: Path, files: dict[str, Sequence[str]]) -> str:
    """Write text files from `{name: lines}` to a directory and return its path."""
    directory.mkdir(exist_ok=True)
    for name, lines in files.items():
        (directory / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(directory)


def make_dataframe(
    spark: SparkSession, rows: Sequence[dict | tuple], schema: str
) -> DataFrame:
    """Build a DataFrame from rows and a schema, as accepted by `make_arrow_table`."""
    return spark.createDataFrame(
        make_arrow_table(rows, schema), SCHEMAS.get(schema, schema)
    )


def make_landing_rows(
    files: dict[int, tuple[str, Sequence[str]]],
) -> dict[str, list[tuple]]:
    """Build landing table rows from `{file_id: (name, lines)}`, with files arriving in ID order."""
    file_rows = [
        (file_id, name, datetime(2023, 1, 1)) for file_id, (name, _) in files.items()
    ]
    line_rows = [
        (file_id, line_number, line)
        for file_id, (_, lines) in files.items()
        for line_number, line in enumerate(lines, 1)
    ]
    return {"landing_files": file_rows, "landing_lines": line_rows}


def make_landing(
    spark: SparkSession, files: dict[int, tuple[str, Sequence[str]]]
) -> Landing:
    """Build the landing DataFrames from the output of `make_landing_rows`."""
    return Landing(
        *(
            make_dataframe(spark, rows, name)
            for name, rows in make_landing_rows(files).items()
        )
    )


def evaluate_column_function(
    spark: SparkSession, function: Callable[[Column], Column], texts: Sequence
) -> dict:
    """Apply a column function to each text and return `{text: result}`."""
    df = make_dataframe(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", function(F.col("text"))).collect())


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    return _sort_nulls_first(map(tuple, df.select(*columns or ["*"]).collect()))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def watching_writes(
    monkeypatch: pytest.MonkeyPatch, callback: Callable[[DataFrame], None]
):
    """Call `callback` on each DataFrame the block checkpoints or writes to files or a table."""

    def with_callback(action: Callable) -> Callable:
        def wrapper(df: DataFrame, *args, **kwargs):
            callback(df)
            return action(df, *args, **kwargs)

        return wrapper

    with monkeypatch.context() as patch:
        patch.setattr(
            ClassicDataFrame, "checkpoint", with_callback(ClassicDataFrame.checkpoint)
        )
        patch.setattr(
            ClassicDataFrame,
            "write",
            property(with_callback(ClassicDataFrame.write.fget)),
        )
        patch.setattr(table_sinks, "_insert", with_callback(table_sinks._insert))
        yield


@contextmanager
def shuffled_rows(
    monkeypatch: pytest.MonkeyPatch, metric: str = "shuffleRecordsWritten"
) -> Iterator[list[int]]:
    """Record `metric` (rows by default) for each shuffle in the block's checkpoints and writes."""
    metric_values = []

    def visit(node) -> None:
        if node.nodeName() == "Exchange":
            metric_values.append(node.metrics().apply(metric).value())
        if node.nodeName() == "AdaptiveSparkPlan":
            visit(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            visit(node.plan())
        for index in range(node.children().size()):
            visit(node.children().apply(index))

    def collect_metrics(df: DataFrame) -> None:
        copy_df = df.select("*")
        copy_df.collect()
        visit(copy_df._jdf.queryExecution().executedPlan())

    with watching_writes(monkeypatch, collect_metrics):
        yield metric_values


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, column types and rows match, ignoring row order."""
    actual = df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows, expected_rows = (
        list(zip(*table.to_pydict().values())) for table in (actual, expected)
    )
    unexpected = _sort_nulls_first(
        (Counter(actual_rows) - Counter(expected_rows)).elements()
    )
    missing = _sort_nulls_first(
        (Counter(expected_rows) - Counter(actual_rows)).elements()
    )
    assert len(unexpected) == len(
        missing
    ), f"surplus {unexpected[:3]}, missing {missing[:3]}"
    for actual_row, expected_row in zip(unexpected, missing):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sort_nulls_first(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
