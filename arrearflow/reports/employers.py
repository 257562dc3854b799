"""Reports on top employers and groups of employers linked by shared credits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrearflow.functions.text import is_digits
from arrearflow.layout import MOVEMENT_LAYOUT, OWNER_OFFICE
from arrearflow.operators.graphs import find_connected_components
from arrearflow.operators.joins import KeyCounts, join_lookup
from arrearflow.operators.ranking import top_per_group
from arrearflow.session import checkpoint
from arrearflow.sources.landing import Landing


def rank_top_employers(movements: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each office's `top_n` employers by credit count, with their share of its credits."""
    office_keys = list(OWNER_OFFICE)
    employer_credits = (
        movements.select(*office_keys, "cve_patron", "credito").dropna().distinct()
    )
    per_employer = employer_credits.groupBy(*office_keys, "cve_patron").agg(
        F.count("*").alias("credits")
    )
    per_office = employer_credits.groupBy(*office_keys).agg(
        F.count_distinct("credito").alias("office_credits")
    )
    order_by = [F.desc("credits"), F.asc("cve_patron")]
    share = F.col("credits") / F.col("office_credits")
    return (
        top_per_group(per_employer, office_keys, order_by, top_n, "place")
        .join(per_office, office_keys)
        .select(
            *office_keys, "place", "cve_patron", "credits", share.alias("office_share")
        )
    )


def find_frequent_employers(landing: Landing, min_share: float = 0.005) -> DataFrame:
    """Return employers with at least `min_share` of the landed records that have an employer.

    Counts are exact. Partial aggregation emits one count per employer and task, so a dominant
    employer does not skew the shuffle.
    """
    counts = (
        landing.records()
        .select(MOVEMENT_LAYOUT.value("cve_patron").alias("cve_patron"))
        .dropna()
        .groupBy("cve_patron")
        .agg(F.count("*").alias("records"))
    )
    with_total = counts.withColumn(
        "total_records", counts.agg(F.sum("records")).scalar()
    )
    return with_total.where(F.col("records") / F.col("total_records") >= min_share)


def find_linked_groups(movements: DataFrame) -> DataFrame:
    """Group employers that share credits, directly or transitively, into connected components.

    Each employer on a credit is linked only to that credit's minimum employer key. This yields the
    same components as linking all pairs, with just one edge per employer and credit.
    """
    employer_credits = checkpoint(
        movements.where(F.col("cve_patron").isNotNull() & is_digits(F.col("credito")))
        .select("credito", "cve_patron")
        .distinct()
    )
    credits = checkpoint(
        employer_credits.groupBy("credito").agg(
            F.min("cve_patron").alias("least_holder"), F.count("*").alias("holders")
        )
    )
    shared_credits = credits.where(F.col("holders") > 1).drop("holders")
    holder_counts = KeyCounts(credits, ["credito"], "holders")
    edges = join_lookup(
        employer_credits, shared_credits, "credito", counts=holder_counts
    ).drop("credito")

    # Attribute each credit to its minimum employer key so it is counted once in its group.
    memberships = (
        employer_credits.select(
            "cve_patron", F.col("cve_patron").alias("root"), F.lit(0).alias("credits")
        )
        .union(credits.select("least_holder", "least_holder", F.lit(1)))
        .union(find_connected_components(edges).withColumn("credits", F.lit(0)))
    )
    employers = checkpoint(
        memberships.groupBy("cve_patron").agg(
            F.min("root").alias("group_id"), F.sum("credits").alias("credits")
        )
    )
    group_totals = employers.groupBy("group_id").agg(
        F.count("*").alias("group_employers"), F.sum("credits").alias("group_credits")
    )
    return join_lookup(employers, group_totals, "group_id").select(
        "cve_patron", "group_id", "group_employers", "group_credits"
    )
