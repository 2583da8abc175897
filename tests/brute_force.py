"""Reference implementations of the models over collected rows, written for clarity, not speed."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from statistics import fmean, median, pstdev

import numpy as np
from pyspark.sql import Row


def is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def is_positive(amount: float | None) -> bool:
    return is_finite(amount) and round(amount, 2) > 0


def compute_clipped_baselines(silver: list[Row]) -> Iterator[tuple]:
    readings = defaultdict(list)
    for row in silver:
        if row.store_id is not None and is_finite(row.temperature):
            readings[row.store_id].append(row.temperature)
    for store, values in readings.items():
        retained, passes = values, 0
        while passes < 10:
            mean, stddev = fmean(retained), pstdev(retained)
            inliers = [
                value for value in retained if abs(value - mean) <= 3 * stddev + 1e-6
            ]
            if len(inliers) == len(retained):
                break
            retained, passes = inliers, passes + 1
        yield store, len(values), len(retained), passes, fmean(retained), pstdev(
            retained
        )


def detect_drift_alarms(silver: list[Row]) -> Iterator[tuple]:
    readings = defaultdict(lambda: defaultdict(list))
    for row in silver:
        has_store_and_time = row.store_id is not None and row.order_time is not None
        if has_store_and_time and row.anomaly_flag == 0 and is_finite(row.temperature):
            readings[row.store_id][row.order_time.date()].append(row.temperature)
    for store, by_day in readings.items():
        days = sorted(by_day)
        if len(days) <= 28:
            continue
        baseline = median(median(by_day[day]) for day in days[:28])
        cusum_up, cusum_down, alarm = 0, 0, (None, None)
        for day in days[28:]:
            deviation = min(5, max(-5, median(by_day[day]) - baseline))
            cusum_up = max(0, cusum_up + deviation - 2)
            cusum_down = max(0, cusum_down - deviation - 2)
            if max(cusum_up, cusum_down) > 20.001:
                alarm = day, "up" if cusum_up > cusum_down else "down"
                break
        yield store, len(days), baseline, *alarm


def refit_tiers(store_performance: list[tuple]) -> list[tuple]:
    stores = [
        row for row in store_performance if row[0] is not None and is_positive(row[1])
    ]
    log_sales = np.log([sales for _, sales, _ in stores])
    tiers = np.array([tier for _, _, tier in stores], dtype=object)

    def compute_centroids() -> dict[str, float]:
        nonempty_tiers = (tier for tier in ("Low", "Medium", "High") if tier in tiers)
        return {tier: log_sales[tiers == tier].mean() for tier in nonempty_tiers}

    for _ in range(20):
        centroids = compute_centroids()
        tiers = np.array(
            [
                min(centroids, key=lambda tier: abs(x - centroids[tier]))
                for x in log_sales
            ],
            object,
        )
    return [
        (*store, tier, math.exp(compute_centroids()[tier]))
        for store, tier in zip(stores, tiers)
    ]


def compute_expected_sales(anomaly_trend: list[tuple]) -> Iterator[tuple]:
    normal, anomalous = [], []
    for store, day, system_anomalies, temp_anomalies, sales in anomaly_trend:
        if store is not None and day is not None and is_positive(sales):
            (
                anomalous if max(system_anomalies or 0, temp_anomalies) > 0 else normal
            ).append((store, day, sales))

    def fit_factors(rows: list[tuple], fixed_factors: dict) -> dict:
        totals, exposure = Counter(), Counter()
        for fit_key, fixed_key, sales in rows:
            totals[fit_key] += sales
            exposure[fit_key] += fixed_factors[fixed_key]
        return {key: totals[key] / exposure[key] for key in totals}

    day_factors = {day: 1.0 for _, day, _ in normal}
    for _ in range(10):
        store_factors = fit_factors(normal, day_factors)
        day_factors = fit_factors(
            [(day, store, sales) for store, day, sales in normal], store_factors
        )
    for store, day, sales in anomalous:
        has_factors = store in store_factors and day in day_factors
        yield store, day, sales, (
            store_factors[store] * day_factors[day] if has_factors else None
        )


def estimate_anomaly_effects(silver: list[Row]) -> Iterator[tuple]:
    """Fit least squares per region on the full design matrix, with one dummy column per store."""
    rows_by_region = defaultdict(list)
    for row in silver:
        if None not in (row.store_id, row.anomaly_flag) and is_finite(row.sales_amount):
            rows_by_region[row.region].append(row)
    for region, rows in rows_by_region.items():
        stores = sorted({row.store_id for row in rows})
        design_matrix = [
            [
                row.anomaly_flag > 0,
                row.is_temp_anomaly,
                *(row.store_id == name for name in stores),
            ]
            for row in rows
        ]
        amounts = [row.sales_amount for row in rows]
        coefficients, _, rank, _ = np.linalg.lstsq(
            np.array(design_matrix, dtype=float), amounts
        )
        effects = coefficients[:2].tolist() if rank == len(stores) + 2 else [None, None]
        yield region, len(rows), len(stores), *effects


def compute_roc_auc(labels: list[int], scores: list[float]) -> float:
    """Return the probability that a flagged order outscores an unflagged one; ties count as 0.5."""
    is_flagged = np.array(labels) == 1
    scores = np.array(scores, dtype=float)
    unflagged_scores = np.sort(scores[~is_flagged])
    n_below = np.searchsorted(unflagged_scores, scores[is_flagged], "left")
    n_at_or_below = np.searchsorted(unflagged_scores, scores[is_flagged], "right")
    return (n_below + n_at_or_below).mean() / 2 / len(unflagged_scores)
