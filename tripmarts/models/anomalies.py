"""Anomaly scoring for trips based on distance, duration, fare and tip.

Each signal is compared with a peer-group baseline: pace with trips of similar distance, fare with the
tariff for the rate code, and tip with trips paid the same way. Baselines are quantiles of physically
plausible trips, which makes them robust to outliers.
"""

from dataclasses import dataclass
from functools import reduce
from operator import add
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    greatest,
    grouping,
    lit,
    log,
    log1p,
    percentile,
    posexplode,
    rint,
    sqrt,
    struct,
    when,
)

from tripmarts.functions.columns import null_as_false, alias_columns, or_zero
from tripmarts.models.fares import MAX_METERED_MINUTES, fit_tariffs
from tripmarts.models.features import distance_band
from tripmarts.operators.joins import broadcast_if_small
from tripmarts.schema import CARD_PAYMENT

_DISPLAY_COLUMNS = (
    "trip_id",
    "pickup_datetime",
    "trip_distance",
    "trip_duration_minutes",
    "fare_amount",
    "tip_amount",
)
INPUT_COLUMNS = (*_DISPLAY_COLUMNS, "payment_type", "rate_code_id")

# Fraction of the peer group excluded from the baseline range in each tail.
_TAIL_PROBABILITY = 0.025
_BIN_WIDTH = 0.005

# Group size at which the group estimate and the global estimate get equal weight.
_SHRINKAGE_PRIOR_COUNT = 30

_PLAUSIBLE_MPH = (1, 80)

# Riders also tip on surcharges, so a tip of a few dollars is normal even on the smallest fare.
_TYPICAL_SURCHARGES = 5.0


@dataclass(frozen=True)
class _Signal:
    """A metric scored against its peer group.

    ``least_spread`` is a floor on the spread, so that tiny differences from a constant baseline (a flat
    fare, or a tip that is always zero) are not flagged.
    """

    name: str
    value: Column
    peers: Column | None
    least_spread: float


def _build_signals() -> list[_Signal]:
    miles = col("trip_distance")
    minutes = col("trip_duration_minutes")
    fare = col("fare_amount")
    tip = col("tip_amount")
    is_tip_expected = null_as_false(col("payment_type") == CARD_PAYMENT) | (tip > 0)
    log_tip_ratio = log1p(F.abs(tip) / (fare + _TYPICAL_SURCHARGES))
    # A zero tip is normal, but a negative tip is a data error, so shift it well outside the normal range.
    tip_signal = when(tip < 0, -1 - log_tip_ratio).otherwise(log_tip_ratio)
    return [
        _Signal("distance", log(miles), None, 0.5),
        _Signal("pace", log(minutes / miles), distance_band(), 0.1),
        _Signal("fare", log(fare / col("expected_fare")), col("rate_code_id"), 0.1),
        _Signal("tip", tip_signal, is_tip_expected, 0.05),
    ]


def anomaly_scores(trips: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Compute an anomaly score for every trip. Scans ``trips`` three times.

    The four ``_deviation`` columns are robust z-scores against the baseline, or 0 where the value is
    null. ``anomaly_score`` is their Euclidean norm and ``main_reason`` names the largest in magnitude.
    """
    signals = _build_signals()
    features = _with_expected_fares(trips).select(
        *_DISPLAY_COLUMNS,
        "plausible",
        "expected_fare",
        *[signal.value.alias(signal.name) for signal in signals],
        *[
            lit(signal.peers).cast("double").alias(f"{signal.name}_peers")
            for signal in signals
        ],
    )
    baselines = broadcast_if_small(
        _compute_baselines(features.filter("plausible"), signals)
    )
    global_baselines = {
        row.signal: row for row in baselines.filter("overall").collect()
    }

    for index, signal in enumerate(signals):
        features = _with_deviation(
            features,
            signal,
            baselines.filter(col("signal") == index),
            global_baselines.get(index),
        )

    deviations = {signal.name: col(f"{signal.name}_deviation") for signal in signals}
    score = sqrt(
        reduce(add, [deviation * deviation for deviation in deviations.values()])
    )
    max_deviation = greatest(*map(F.abs, deviations.values()))
    reason = coalesce(
        *[
            when(F.abs(deviation) == max_deviation, name)
            for name, deviation in deviations.items()
        ]
    )
    score_cols = {
        "anomaly_score": score,
        "main_reason": reason,
        "is_anomaly": score > threshold,
    }
    return features.select(
        *_DISPLAY_COLUMNS,
        "expected_fare",
        *deviations.values(),
        *alias_columns(score_cols),
    )


def _shrink_estimate(estimate_col: str, count_col: str, prior: Column) -> Column:
    """Shrink a group estimate towards ``prior``, more for smaller groups, so scores vary smoothly with group size."""
    weight = 1 / (1 + F.pow(_SHRINKAGE_PRIOR_COUNT / col(count_col), 2))
    return coalesce(prior + weight * (col(estimate_col) - prior), prior)


def _with_deviation(
    features: DataFrame,
    signal: _Signal,
    peer_baselines: DataFrame,
    global_baseline: Row | None,
) -> DataFrame:
    baseline = {
        name: lit(global_baseline[name] if global_baseline else None)
        for name in ("middle", "spread_below", "spread_above")
    }
    joined = features
    if signal.peers is not None:
        joined = features.join(
            peer_baselines, col(f"{signal.name}_peers") == col("peers"), "left"
        )
        baseline = {
            name: _shrink_estimate(name, "trips", prior)
            for name, prior in baseline.items()
        }
    residual = col(signal.name) - baseline["middle"]
    spread = when(residual < 0, baseline["spread_below"]).otherwise(
        baseline["spread_above"]
    )
    deviation = or_zero(residual / greatest(spread, lit(signal.least_spread)))
    return joined.select(*features.columns, deviation.alias(f"{signal.name}_deviation"))


def _with_expected_fares(trips: DataFrame) -> DataFrame:
    """Add ``expected_fare`` from each rate code's tariff, shrinking rare codes towards the most common tariff.

    The expected fare is null unless the combination of distance and duration is ``plausible``. Otherwise
    a meter left running would be misreported as a fare anomaly.
    """
    miles = col("trip_distance")
    minutes = col("trip_duration_minutes")
    is_plausible = (60 * miles / minutes).between(*_PLAUSIBLE_MPH) & (
        minutes <= MAX_METERED_MINUTES
    )
    trips = trips.withColumn("plausible", is_plausible)
    tariffs = fit_tariffs(trips.filter("plausible"), "rate_code_id")
    tariffs = broadcast_if_small(tariffs.dropna(subset="base_fare"))
    most_common_tariff = tariffs.orderBy(desc("trip_count"), "rate_code_id").first()

    def shrink_rate(name: str) -> Column:
        return _shrink_estimate(
            name,
            "trip_count",
            lit(most_common_tariff[name] if most_common_tariff else None),
        )

    expected_fare = (
        shrink_rate("base_fare")
        + shrink_rate("per_mile") * miles
        + shrink_rate("per_minute") * minutes
    )
    clipped_fare = when(col("expected_fare") < 1, 1.0).otherwise(col("expected_fare"))
    return (
        trips.join(tariffs, "rate_code_id", "left")
        .select(
            *trips.columns, when(col("plausible"), expected_fare).alias("expected_fare")
        )
        .withColumn("expected_fare", clipped_fare)
    )


def _compute_baselines(features: DataFrame, signals: list[_Signal]) -> DataFrame:
    """Compute the median (``middle``) and spreads for each ``signal`` index, per peer group and ``overall``.

    Quantiles are estimated from histograms. Values are log-scaled, so even extreme outliers add few bins.
    """
    binned_signals = [
        struct(
            col(f"{signal.name}_peers").alias("peers"),
            (rint(col(signal.name) / _BIN_WIDTH) * _BIN_WIDTH).alias("bin"),
        )
        for signal in signals
    ]
    quantiles = percentile(
        "bin", [_TAIL_PROBABILITY, 0.5, 1 - _TAIL_PROBABILITY], col("count")
    )
    tail_z_score = NormalDist().inv_cdf(1 - _TAIL_PROBABILITY)
    return (
        features.select(posexplode(array(*binned_signals)).alias("signal", "seen"))
        .groupBy("signal", "seen.peers", "seen.bin")
        .count()
        .filter(col("bin").isNotNull())
        .groupingSets([["signal", "peers"], ["signal"]], "signal", "peers")
        .agg(
            (grouping("peers") == 1).alias("overall"),
            F.sum("count").alias("trips"),
            quantiles[1].alias("middle"),
            ((quantiles[1] - quantiles[0]) / tail_z_score).alias("spread_below"),
            ((quantiles[2] - quantiles[1]) / tail_z_score).alias("spread_above"),
        )
    )
