"""Office reports on the final table: invalid codes, rollups, cross-office captures and mergers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrearflow.functions.offices import previous_office_columns
from arrearflow.layout import MOVEMENT_LAYOUT, OWNER_OFFICE, USER_OFFICE
from arrearflow.operators.graphs import resolve_chains
from arrearflow.operators.joins import join_lookup
from arrearflow.session import checkpoint

_ROLLUP_COLUMNS = ["cve_delegacion_ant", "cve_subdelegacion_ant", "anio_periodo"]


def find_unknown_offices(movements: DataFrame, offices: DataFrame) -> DataFrame:
    """Return credit offices (`owner`) and user offices (`user`) missing from the office catalog."""
    role_structs = [
        F.struct(
            F.lit(role).alias("role"),
            F.col(district).alias("district"),
            F.col(office).alias("office"),
        )
        for role, (district, office) in {
            "owner": OWNER_OFFICE,
            "user": USER_OFFICE,
        }.items()
    ]
    is_well_formed = (F.length("district") == 2) & (F.length("office") == 2)
    referenced_offices = movements.select(
        "cve_patron", F.inline(F.array(*role_structs))
    ).withColumn("office_code", F.when(is_well_formed, F.concat("district", "office")))
    return (
        join_lookup(
            referenced_offices,
            offices.select("office_code"),
            "office_code",
            "left_anti",
        )
        .groupBy("role", "district", "office")
        .agg(
            F.count("*").alias("movement_rows"),
            F.count_distinct("cve_patron").alias("employers"),
        )
    )


def find_stale_previous_codes(movements: DataFrame) -> DataFrame:
    """Find stored `*_ant` values that differ from their recomputed values, per office and column.

    Reports by previous office group on these columns, so they count stale rows in the wrong group.
    """
    expected = previous_office_columns(*map(F.col, OWNER_OFFICE))
    checks = [
        F.struct(
            F.lit(name).alias("field"),
            F.col(name).alias("stored"),
            value.alias("expected"),
        )
        for name, value in expected.items()
    ]
    return (
        movements.select(*OWNER_OFFICE, "fec_carga", F.inline(F.array(*checks)))
        .where(~F.col("stored").eqNullSafe(F.col("expected")))
        .groupBy(*OWNER_OFFICE, "field", "stored", "expected")
        .agg(
            F.count("*").alias("movement_rows"), F.max("fec_carga").alias("last_loaded")
        )
    )


def rollup_by_previous_office(movements: DataFrame) -> DataFrame:
    """Count rows, credits and employers by previous office and period year, with subtotals.

    `level` is the number of active grouping columns, which distinguishes subtotals from null keys.
    """
    # Pre-aggregate duplicates: exact distinct counts over these grouping sets expand each row 12x.
    preaggregated = movements.groupBy(*_ROLLUP_COLUMNS, "credito", "cve_patron").count()
    metrics = [
        F.zeroifnull(F.sum("count")).alias("movement_rows"),
        F.count_distinct("credito").alias("credits"),
        F.count_distinct("cve_patron").alias("employers"),
    ]
    grouping_sets = [
        _ROLLUP_COLUMNS[:depth] for depth in range(1, len(_ROLLUP_COLUMNS) + 1)
    ]
    level = len(_ROLLUP_COLUMNS) - F.bit_count(F.grouping_id())
    subtotals = preaggregated.groupingSets(grouping_sets, *_ROLLUP_COLUMNS).agg(
        level.alias("level"), *metrics
    )
    # Unlike a rollup, a global aggregate returns a row even when the table is empty.
    grand_total = preaggregated.agg(F.lit(0).alias("level"), *metrics)
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "level", *_ROLLUP_COLUMNS, "movement_rows", "credits", "employers"
    )


def count_cross_office_captures(movements: DataFrame) -> DataFrame:
    """Count movements captured by users of another office, per owner office and user office."""
    office_pair = [*OWNER_OFFICE, *USER_OFFICE]
    pair_counts = (
        movements.dropna(subset=office_pair)
        .select(*MOVEMENT_LAYOUT.names)
        .distinct()
        .groupBy(*office_pair)
        .agg(F.count("*").alias("captures"), F.count_distinct("usuario").alias("users"))
    )
    # Window partitions stay small: one row per user office rather than per capture.
    owner_total = F.sum("captures").over(Window.partitionBy(*OWNER_OFFICE))
    return pair_counts.withColumn("owner_share", F.col("captures") / owner_total).where(
        F.array(*OWNER_OFFICE) != F.array(*USER_OFFICE)
    )


def compute_totals_after_mergers(movements: DataFrame, offices: DataFrame) -> DataFrame:
    """Resolve each office to its current office after mergers, with movement counts for both."""
    office_counts = movements.groupBy(F.concat(*OWNER_OFFICE).alias("office_code")).agg(
        F.count("*").alias("own_rows")
    )
    chains = resolve_chains(
        offices.select("office_code", "merged_into").toDF("node", "target")
    )
    successors = chains.withColumnsRenamed(
        {"node": "office_code", "end": "current_code"}
    )
    with_counts = checkpoint(
        successors.join(office_counts, "office_code", "left").fillna({"own_rows": 0})
    )
    merged_totals = with_counts.groupBy("current_code").agg(
        F.sum("own_rows").alias("current_rows")
    )
    return join_lookup(with_counts, merged_totals, "current_code", "left").select(
        "office_code",
        "status",
        "current_code",
        F.col("hops").cast("int"),
        "own_rows",
        "current_rows",
    )
