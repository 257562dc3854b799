"""Corpus-wide deduplication of repeated line spans.

Texts are compared using a sliding window of three lines by default. The first occurrence of each
window, by `doc_id` and then position, is kept; lines covered by later occurrences are removed.
Repeats shorter than a window, such as a common heading, are preserved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrearflow.llm.frames import join_results, bind, document_key, scratch_tables
from arrearflow.operators.joins import KeyCounts, join_lookup
from arrearflow.session import checkpoint

WINDOW_LINES = 3

_TRIM_CHARS = " \t\r\f\v"
_EMPTY_SPANS_SQL = "cast(array() as array<struct<first_line: int, last_line: int>>)"

# Windows use a 128-bit hash, since a 64-bit hash would collide on a large corpus.
_WINDOW_HASH_COLUMNS = ["high", "low"]


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Remove repeated lines from `text`, keeping every row of `docs`.

    Adds `removed_spans`, the zero-based `first_line` and `last_line` of each merged span removed,
    and `n_removed_lines`, the total line count. A text with all its lines removed becomes empty.

    Lines are split on line feeds and trimmed for comparison. Blank lines are excluded from windows
    and removed only if a duplicate window spans them. Null texts and texts shorter than one window
    are unchanged. Null ids sort first, and texts sharing an id are ordered by hash. Rows with the
    same id and text are treated as one document and get the same result.
    """
    deduplicated, result_col = _deduplicate_lines(docs, window_lines)
    spans = F.coalesce(F.col(result_col)["spans"], F.expr(_EMPTY_SPANS_SQL))
    n_removed = F.aggregate(
        spans, F.lit(0), lambda acc, span: acc + span.last_line - span.first_line + 1
    )
    return deduplicated.withColumns(
        {"removed_spans": spans, "n_removed_lines": n_removed}
    ).drop(result_col)


def drop_repeated_lines(docs: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """Like `remove_repeated_lines`, but add no columns and drop rows left blank by the removal."""
    deduplicated, result_col = _deduplicate_lines(docs, window_lines)
    return deduplicated.where(F.isnull(result_col) | F.col("text").rlike(r"\S")).drop(
        result_col
    )


def find_repeated_spans(docs: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """Return the `key` of each document with duplicate windows and the line `spans` they cover."""
    if window_lines < 1:
        raise ValueError("a window must have at least one line")
    with scratch_tables(docs.sparkSession, "lines") as store:
        window_array = _build_line_windows(F.col("text"), window_lines)
        windows = store(
            docs.select(document_key().alias("key"), F.inline(window_array))
        )
        position = F.struct("key", "first_line")
        duplicates = store(
            windows.groupBy(*_WINDOW_HASH_COLUMNS)
            .agg(F.min(position).alias("original"), F.count("*").alias("copies"))
            .where(F.col("copies") > 1)
        )
        counts = KeyCounts(duplicates, _WINDOW_HASH_COLUMNS, "copies")
        line_ranges = F.sort_array(F.collect_set(F.struct("first_line", "last_line")))
        return checkpoint(
            join_lookup(windows, duplicates, _WINDOW_HASH_COLUMNS, counts=counts)
            .where(position != F.col("original"))
            .groupBy("key")
            .agg(line_ranges.alias("covered"))
            .select("key", bind(F.col("covered"), _merge_windows).alias("spans"))
        )


def _deduplicate_lines(docs: DataFrame, window_lines: int) -> tuple[DataFrame, str]:
    """Return the rows with deduplicated text and the name of the struct column holding `spans`."""
    joined, result_col = join_results(
        docs, find_repeated_spans(docs, window_lines), document_key()
    )
    deduplicated_text = _remove_spans(F.col("text"), F.col(result_col)["spans"])
    text = F.when(F.isnull(result_col), F.col("text")).otherwise(deduplicated_text)
    return joined.withColumn("text", text), result_col


def _build_line_windows(text: Column, window_lines: int) -> Column:
    """Return the hash, `first_line` and `last_line` of each sliding window in a text."""

    def index_line(line: Column, line_number: Column) -> Column:
        return F.struct(
            line_number.alias("number"), F.btrim(line, F.lit(_TRIM_CHARS)).alias("text")
        )

    def build_windows(lines: Column) -> Column:
        def build_window(first: Column, start: Column) -> Column:
            members = [lines[start + offset] for offset in range(window_lines)]
            texts = [member.text for member in members]
            return F.struct(
                *(
                    F.xxhash64(F.lit(hash_col), *texts).alias(hash_col)
                    for hash_col in _WINDOW_HASH_COLUMNS
                ),
                first.number.alias("first_line"),
                members[-1].number.alias("last_line"),
            )

        n_windows = F.greatest(F.size(lines) - (window_lines - 1), F.lit(0))
        return F.transform(F.slice(lines, 1, n_windows), build_window)

    lines = F.transform(F.split(text, "\n"), index_line)
    return bind(F.filter(lines, lambda line: line.text != ""), build_windows)


def _merge_windows(windows: Column) -> Column:
    """Merge overlapping or adjacent windows into spans. The input must be sorted."""

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(right.first_line > left.last_line + 1, F.lit(True))

    def build_span(first: Column, last: Column) -> Column:
        return F.struct(
            first.first_line.alias("first_line"), last.last_line.alias("last_line")
        )

    start_windows = F.filter(
        windows, lambda window, i: has_gap(F.get(windows, i - 1), window)
    )
    end_windows = F.filter(
        windows, lambda window, i: has_gap(window, F.get(windows, i + 1))
    )
    return F.zip_with(start_windows, end_windows, build_span)


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the lines covered by `spans` from `text`."""

    def join_remaining_lines(lines: Column) -> Column:
        starts = F.array_prepend(F.transform(spans, lambda span: span.last_line + 1), 0)
        stops = F.array_append(spans.first_line, F.size(lines))
        slices = F.zip_with(
            starts, stops, lambda start, stop: F.slice(lines, start + 1, stop - start)
        )
        return F.array_join(F.flatten(slices), "\n")

    return bind(F.split(text, "\n"), join_remaining_lines)
