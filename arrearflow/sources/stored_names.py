"""File naming convention for deliveries in a landing folder.

A file is normally stored under its original name. To distinguish deliveries with the same name,
or to store a large delivery in multiple parts, the ingestion process prefixes a tag:

    <file_id>@<name>            a single-file delivery
    <file_id>.<part>@<name>     one part of a delivery; parts are read in numeric order

After a tag, characters other than ASCII letters, digits and `-._~` may be percent-encoded.
Tag parsing is opt-in, because `2024@a.txt` could also be an ordinary file name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from arrearflow.functions.file_names import cutoff_piece
from arrearflow.functions.text import matches

_TAG_PATTERN = r"-?[0-9]++(?:\.[0-9]{1,18})?@"


@dataclass(frozen=True)
class StoredName:
    """Column expressions that parse a stored file name in the URI-encoded form Spark reports.

    Spark evaluates these for every line, so all except `file_name` are kept as cheap as possible.
    """

    text: Column
    length: Column
    written_at: Column
    tagged: bool

    @classmethod
    def of_scan(cls, tagged: bool) -> StoredName:
        """Create a `StoredName` from a file scan's `_metadata` column."""
        fields = ("file_name", "file_size", "file_modification_time")
        return cls(*(F.col(f"_metadata.{field}") for field in fields), tagged)

    @classmethod
    def of_listing(cls, tagged: bool) -> StoredName:
        """Create a `StoredName` from the columns of a folder listing."""
        return cls(F.col("stored_name"), F.col("length"), F.col("written_at"), tagged)

    def matches(self, name_pattern: str) -> Column:
        """Match the original file name against a pattern whose literals need no URL encoding."""
        return matches(
            self.text,
            f"(?:{_TAG_PATTERN})?+{name_pattern}" if self.tagged else name_pattern,
        )

    def file_id(self) -> Column:
        """Return the ID in the tag or, if untagged, a hash of name, size and modification time.

        An untagged file that is resent under the same name therefore counts as a new delivery.
        """
        raw_id = F.substring_index(self._tag(), ".", 1)
        tagged_id = F.coalesce(raw_id.try_cast("bigint"), F.xxhash64(raw_id))
        metadata_hash = F.xxhash64(self.text, self.length, self.written_at)
        return F.when(self._is_tagged(), tagged_id).otherwise(metadata_hash)

    def part(self) -> Column:
        """Return the part number, or 0 for a single-file delivery."""
        part_number = F.substring_index(self._tag(), ".", -1).try_cast("bigint")
        return F.when(
            self._is_tagged() & self._tag().contains("."), part_number
        ).otherwise(0)

    def file_name(self) -> Column:
        """Return the original file name, decoded and without its tag."""
        name = (
            F.regexp_replace(self.text, rf"\A{_TAG_PATTERN}", "")
            if self.tagged
            else self.text
        )
        return self._decoded(name)

    def cutoff_piece(self) -> Column:
        """Return the segment of a record file's original name that starts with its cut-off."""
        return self._decoded(cutoff_piece(self.text))

    def _is_tagged(self) -> Column:
        return self.text.rlike(rf"\A{_TAG_PATTERN}") if self.tagged else F.lit(False)

    def _tag(self) -> Column:
        return F.substring_index(self.text, "@", 1)

    def _decoded(self, piece: Column) -> Column:
        stored = _url_decode(piece)
        original = F.when(self._is_tagged(), _url_decode(stored)).otherwise(stored)
        return F.when(self.text.contains("%"), original).otherwise(piece)


def _url_decode(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)
