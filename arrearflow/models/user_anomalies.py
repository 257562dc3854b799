"""Score users by how far their capture behaviour deviates from that of their peers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrearflow.functions.dates import capture_time
from arrearflow.layout import MOVEMENT_LAYOUT, OWNER_OFFICE, USER_OFFICE
from arrearflow.operators.joins import join_lookup
from arrearflow.session import checkpoint

# Scored features and their minimum scales: the smallest deviation that can score one point.
_FEATURE_MIN_SCALES = {
    "off_hours": 0.02,
    "other_offices": 0.02,
    "type_mix": 0.02,
    "volume": 0.1,
}

_FIRST_WORKING_HOUR, _LAST_WORKING_HOUR = 7, 19
_SATURDAY = 5
_NORMAL_IQR = 1.349


def compute_anomaly_scores(
    movements: DataFrame, score_threshold: float = 3.5
) -> DataFrame:
    """Return one row per user with four features, their scores, and the maximum as `score`.

    The features are the share of captures at night or at weekends, the share on other offices'
    credits, the distance between the user's and the overall movement type distribution, and the
    captures per active day. Each feature gets a one-sided robust z-score relative to the median
    user, with the standard deviation widened to cover sampling error for users with few captures.
    `reason` names the top-scoring feature; `is_lead` flags scores at or above `score_threshold`.
    """
    user_features = checkpoint(_compute_user_features(movements))
    quartile_aggs = [
        F.percentile_approx(feature, [0.25, 0.5, 0.75]).alias(feature)
        for feature in _FEATURE_MIN_SCALES
    ]
    (quartiles,) = user_features.agg(*quartile_aggs).collect()

    def score_feature(feature: str) -> Column:
        q1, median, q3 = quartiles[feature] or (0.0, 0.0, 0.0)
        scale = max((q3 - q1) / _NORMAL_IQR, _FEATURE_MIN_SCALES[feature])
        # The variance of a proportion estimated from n captures is at most 1 / (4 n).
        stddev = F.sqrt(scale**2 + 0.25 / F.col("captures"))
        return F.greatest((F.col(feature) - median) / stddev, F.lit(0.0))

    feature_scores = [
        F.struct(score_feature(name).alias("score"), F.lit(name).alias("name"))
        for name in _FEATURE_MIN_SCALES
    ]
    top_feature = F.greatest(*feature_scores)
    return user_features.select(
        "usuario",
        "captures",
        "captures_per_day",
        F.col("off_hours").alias("off_hours_share"),
        F.col("other_offices").alias("other_offices_share"),
        F.col("type_mix").alias("type_mix_distance"),
        *[
            score_feature(feature).alias(f"{feature}_score")
            for feature in _FEATURE_MIN_SCALES
        ],
        top_feature["score"].alias("score"),
        F.when(top_feature["score"] > 0, top_feature["name"]).alias("reason"),
        (top_feature["score"] >= score_threshold).alias("is_lead"),
    )


def _compute_user_features(movements: DataFrame) -> DataFrame:
    """Compute per-user features, deduplicating captures that were loaded more than once."""
    captured_at = F.col("captured_at")
    is_working_hour = F.hour(captured_at).between(
        _FIRST_WORKING_HOUR, _LAST_WORKING_HOUR
    )
    is_off_hours = ~is_working_hour | (F.weekday(captured_at) >= _SATURDAY)
    is_other_office = F.concat(*OWNER_OFFICE) != F.concat(*USER_OFFICE)
    daily_counts = checkpoint(
        movements.where(F.col("usuario").isNotNull())
        .select(*MOVEMENT_LAYOUT.names)
        .distinct()
        .withColumn(
            "captured_at", capture_time(F.col("fec_captura"), F.col("hora_captura"))
        )
        .fillna({"tipo_registro": ""})
        .groupBy("usuario", "tipo_registro", captured_at.cast("date").alias("day"))
        .agg(
            F.count("*").alias("captures"),
            F.count(captured_at).alias("timed"),
            F.count_if(is_off_hours).alias("off_hours"),
            F.count(is_other_office).alias("placed"),
            F.count_if(is_other_office).alias("elsewhere"),
        )
    )
    user_stats = daily_counts.groupBy("usuario").agg(
        F.sum("captures").alias("captures"),
        F.try_divide(F.sum("timed"), F.count_distinct("day")).alias("captures_per_day"),
        F.try_divide(F.sum("off_hours"), F.sum("timed")).alias("off_hours"),
        F.try_divide(F.sum("elsewhere"), F.sum("placed")).alias("other_offices"),
    )
    with_volume = user_stats.withColumn("volume", F.log("captures_per_day"))
    return with_volume.join(_compute_type_mix_distances(daily_counts), "usuario")


def _compute_type_mix_distances(daily_counts: DataFrame) -> DataFrame:
    """Compute each user's Hellinger distance (0 to 1) from the overall movement type distribution."""
    per_user = daily_counts.groupBy("usuario", "tipo_registro").agg(
        F.sum("captures").alias("own")
    )
    per_type = daily_counts.groupBy("tipo_registro").agg(
        F.sum("captures").cast("double").alias("all")
    )
    overlaps = (
        join_lookup(per_user, per_type, "tipo_registro")
        .groupBy("usuario")
        .agg(
            (F.sum(F.sqrt(F.col("own") * F.col("all"))) / F.sqrt(F.sum("own"))).alias(
                "overlap"
            )
        )
    )
    bhattacharyya_coeff = F.col("overlap") / F.sqrt(
        daily_counts.agg(F.sum("captures")).scalar()
    )
    distance = F.sqrt(F.greatest(1 - bhattacharyya_coeff, F.lit(0.0)))
    return overlaps.select("usuario", distance.alias("type_mix"))
