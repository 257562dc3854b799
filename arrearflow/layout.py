"""The fixed-width record layout and the columns of the final table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from arrearflow.functions.text import trim_to_null


@dataclass(frozen=True)
class FixedWidthLayout:
    """Names and character widths of consecutive fields: key fields first, then detail fields.

    The methods build expressions over the raw record column, named `record` by default.
    A truncated record yields short or empty fields instead of raising an error.
    """

    key_widths: Mapping[str, int]
    detail_widths: Mapping[str, int]

    def __post_init__(self) -> None:
        if not self.key_widths:
            raise ValueError("a layout needs at least one key field")
        if duplicates := self.key_widths.keys() & self.detail_widths.keys():
            raise ValueError(f"fields declared twice: {sorted(duplicates)}")
        if min(self.widths.values()) < 1:
            raise ValueError("every field must be at least one character wide")

    @property
    def widths(self) -> dict[str, int]:
        return {**self.key_widths, **self.detail_widths}

    @property
    def names(self) -> list[str]:
        return list(self.widths)

    @property
    def key_names(self) -> list[str]:
        return list(self.key_widths)

    @property
    def detail_names(self) -> list[str]:
        return list(self.detail_widths)

    @property
    def width(self) -> int:
        return sum(self.widths.values())

    @property
    def key_width(self) -> int:
        return sum(self.key_widths.values())

    def key(self, record_col: str = "record") -> Column:
        """Return the key as one untrimmed string, cheaper to shuffle than separate fields."""
        return F.substring(record_col, 1, self.key_width)

    def detail(self, record_col: str = "record") -> Column:
        """Return all detail fields as one untrimmed string."""
        return F.substring(record_col, self.key_width + 1, self.width - self.key_width)

    def content(self, record_col: str = "record") -> Column:
        """Return the record truncated to the layout width."""
        return F.substring(record_col, 1, self.width)

    def field(self, name: str, record_col: str = "record") -> Column:
        """Extract one field, preserving its padding."""
        start = 1 + sum(
            self.widths[preceding] for preceding in self.names[: self.names.index(name)]
        )
        return F.substring(record_col, start, self.widths[name])

    def value(self, name: str, record_col: str = "record") -> Column:
        """Extract one field in its published form: trimmed, or null if blank."""
        return trim_to_null(self.field(name, record_col))

    def fields(self, record_col: str = "record") -> list[Column]:
        """Extract all fields as named columns, preserving their padding."""
        return [self.field(name, record_col).alias(name) for name in self.names]

    def values(self, record_col: str = "record") -> list[Column]:
        """Extract all fields as named columns in their published form (see `value`)."""
        return [self.value(name, record_col).alias(name) for name in self.names]


# Layout of the 71-character credit movement record.
MOVEMENT_LAYOUT = FixedWidthLayout(
    key_widths={
        "cve_patron": 8,
        "cve_modalidad": 2,
        "periodo": 6,
        "credito": 9,
        "fec_movto": 10,
        "tipo_registro": 2,
        "fec_captura": 10,
        "cve_delegacion": 2,
        "cve_subdelegacion": 2,
    },
    detail_widths={
        "cve_deleg_usuario": 2,
        "cve_subdel_usuario": 2,
        "usuario": 8,
        "hora_captura": 8,
    },
)

# Columns of the final table in schema order. All are strings.
FINAL_COLUMNS = (
    "cve_delegacion",
    "cve_delegacion_ant",
    "periodo",
    "cve_subdelegacion",
    "cve_subdelegacion_ant",
    "cve_patron",
    "cve_modalidad",
    "credito",
    "fec_movto",
    "tipo_registro",
    "fec_captura",
    "fec_carga",
    "cve_deleg_usuario",
    "cve_subdel_usuario",
    "cve_deleg_usuario_ant",
    "cve_subdel_usuario_ant",
    "usuario",
    "hora_captura",
    "anio_periodo",
    "mes_periodo",
    "anio_corte",
    "mes_corte",
    "fecha_carga",
    "fecha_proceso",
)

CUTOFF_COLUMNS = ("anio_corte", "mes_corte")
LOAD_TIME_COLUMNS = ("fec_carga", "fecha_carga", "fecha_proceso")
OWNER_OFFICE = ("cve_delegacion", "cve_subdelegacion")
USER_OFFICE = ("cve_deleg_usuario", "cve_subdel_usuario")
