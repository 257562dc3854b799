"""Validation of staging files before their columns are loaded by position."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrearflow.functions.lines import (
    is_blank,
    parse_delimited_line,
    count_delimited_values,
)
from arrearflow.layout import FINAL_COLUMNS
from arrearflow.operators.ranking import keep_first
from arrearflow.sources.delimited import PIPE


def check_headers(
    staged_lines: DataFrame, columns: Sequence[str] = FINAL_COLUMNS
) -> DataFrame:
    """Validate each staging file's header against `columns` and count its ragged rows.

    Lines are first grouped by field count. Rows with the header's field count fall into the same
    group as the header, which avoids joining every line to it.
    """
    line = F.col("line")
    # Blank lines have a field count of zero and sort last.
    with_width = staged_lines.withColumn("blank", is_blank(line)).withColumn(
        "width", F.when(F.col("blank"), 0).otherwise(count_delimited_values(line, PIPE))
    )
    order_by = ["blank", "line_no"]
    per_width = keep_first(
        with_width,
        ["stage_id", "width"],
        order_by,
        F.count_if(~F.col("blank")).alias("fitting"),
    )
    headers = keep_first(
        per_width, ["stage_id"], order_by, F.sum("fitting").alias("filled")
    )

    lowercase_line = F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
    actual_names = F.array(*[F.col("header")[name] for name in columns])
    expected_names = F.lit([name.lower() for name in columns])
    status = (
        F.when(F.col("width") != len(columns), "different")
        .when(actual_names == expected_names, "ok")
        .when(F.sort_array(actual_names) == F.sort_array(expected_names), "reordered")
        .otherwise("different")
    )
    return headers.withColumn(
        "header", parse_delimited_line(lowercase_line, columns, PIPE)
    ).select(
        "stage_id",
        status.alias("status"),
        F.col("width").alias("header_columns"),
        F.greatest(F.col("filled") - 1, F.lit(0)).alias("data_rows"),
        (F.col("filled") - F.col("fitting")).alias("ragged_rows"),
    )
