"""Read and write pipe-delimited UTF-8 files with a header row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from arrearflow.file_system import create_empty_file, list_entry_names, exists
from arrearflow.sources.delimited import PIPE

MARKER_FILE = "_PIPE_FILES"
_TEMPORARY_FOLDER = "_temporary"

_WRITE_OPTIONS = {
    "sep": PIPE,
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # The writer quotes the first field if it starts with the comment character (`#` by default).
    "comment": PIPE,
}


def write_pipe_files(
    df: DataFrame, folder: str, partition_by: str | None = None
) -> None:
    """Write `df` to `folder` as pipe-delimited files, overwriting any previous output.

    Raises `FileExistsError` if the folder holds other data, so a mistyped path cannot destroy it.
    """
    spark = df.sparkSession
    has_marker = exists(spark, f"{folder}/{MARKER_FILE}")
    if not has_marker and any(
        name != _TEMPORARY_FOLDER for name in list_entry_names(spark, folder)
    ):
        raise FileExistsError(
            f"{folder} holds files that are not an earlier set of pipe files"
        )
    writer = df.write.format("csv").options(header=True, **_WRITE_OPTIONS)
    if len(set(df.columns) - {partition_by}) == 1:
        # A null in a single-column file would otherwise be a blank line, which readers skip.
        writer = writer.option("nullValue", '""')
    writer.save(folder, mode="overwrite", partitionBy=partition_by)
    create_empty_file(spark, f"{folder}/{MARKER_FILE}")


def read_pipe_files(
    spark: SparkSession, folder: str, columns: Sequence[str]
) -> DataFrame:
    """Read the output of `write_pipe_files`, preserving newlines embedded in values.

    Multiline files are not splittable, which is fine here because each was written by one task.
    """
    schema = StructType([StructField(name, StringType()) for name in columns])
    reader = spark.read.options(
        header=True, multiLine=True, lineSep="\n", recursiveFileLookup=True
    )
    return reader.csv(folder, schema, PIPE)


def pipe_line(values: Sequence[Column | str]) -> Column:
    """Serialize `values` as `write_pipe_files` would, without the line terminator."""
    return F.to_csv(F.struct(*values), _WRITE_OPTIONS)
