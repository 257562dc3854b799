"""Mappings from current office codes to the codes used before the reorganisation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Previous district code -> current district/office keys of the offices it contained.
PREVIOUS_DISTRICTS = {
    "35": ("39/11", "39/16", "39/54"),
    "36": ("39/56", "39/57"),
    "37": ("40/01", "40/06", "40/58"),
    "38": ("40/11", "40/54"),
}

# Previous office code -> current district/office key. Only changed codes are listed.
PREVIOUS_OFFICES = {"54": ("40/58",)}


def previous_office_columns(district: Column, office: Column) -> dict[str, Column]:
    """Derive the final table's four `*_ant` columns from the office that owns the credit.

    The two user columns are also derived from the owning office. Previously published rows
    were populated that way, and new rows must stay comparable with them.
    """
    office_key = F.concat(district, F.lit("/"), office)
    previous_district = _map_to_previous_code(
        office_key, PREVIOUS_DISTRICTS, unchanged=district
    )
    previous_office = _map_to_previous_code(
        office_key, PREVIOUS_OFFICES, unchanged=office
    )
    return {
        "cve_delegacion_ant": previous_district,
        "cve_subdelegacion_ant": previous_office,
        "cve_deleg_usuario_ant": previous_district,
        "cve_subdel_usuario_ant": previous_office,
    }


def _map_to_previous_code(
    office_key: Column, mapping: Mapping[str, Sequence[str]], unchanged: Column
) -> Column:
    cases = [
        F.when(office_key.isin(*offices), code) for code, offices in mapping.items()
    ]
    return F.coalesce(*cases, unchanged)
