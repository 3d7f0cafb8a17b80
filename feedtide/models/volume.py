"""Hourly post volume forecasting based on daily seasonality.

Spark aggregates the history into a count, mean and variance for each hour of the day, and the model
is fitted to those 24 rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.functions.times import HOUR, utc_hour, window_start

HOURS_PER_DAY = 24
HARMONICS = 2


def hourly_counts(posts: DataFrame) -> DataFrame:
    """Count ``posts`` by arrival hour. Hours without posts are omitted."""
    return posts.groupBy(window_start("arrival_ts", HOUR).alias("hour_start")).agg(
        F.count("*").alias("posts")
    )


def fill_missing_hours(counts: DataFrame, start: int, end: int) -> DataFrame:
    """Return hourly counts for ``[start, end)``, given in epoch seconds, filling missing hours with 0."""
    hours = counts.sparkSession.range(start, end, HOUR).select(
        F.timestamp_seconds("id").alias("hour_start")
    )
    return hours.join(counts, "hour_start", "left").fillna(0, "posts")


@dataclass(frozen=True)
class DailySeasonality:
    """The historical mean and the forecast post count for each hour of the day."""

    means: tuple[float, ...]
    expected: tuple[float, ...]

    @classmethod
    def fit(cls, history: DataFrame) -> DailySeasonality:
        """Fit the model to a series of hourly counts with no missing hours.

        Hourly means are noisy over a short history, so they are shrunk toward a harmonic regression curve.
        Shrinkage is strong when sampling noise explains the residuals, and vanishes when it doesn't.
        """
        sample_sizes, means, variances = np.zeros((3, HOURS_PER_DAY))
        stats = history.groupBy(utc_hour("hour_start")).agg(
            F.count("*"), F.avg("posts"), F.var_samp("posts")
        )
        for hour, count, mean, variance in stats.collect():
            sample_sizes[hour], means[hour], variances[hour] = (
                count,
                mean,
                variance or 0,
            )
        if sample_sizes.min() < 2:
            return cls(tuple(means.tolist()), tuple(means.tolist()))

        angles = (
            np.outer(np.arange(HOURS_PER_DAY), np.arange(1, HARMONICS + 1))
            * 2
            * np.pi
            / HOURS_PER_DAY
        )
        design_matrix = np.column_stack(
            [np.ones(HOURS_PER_DAY), np.sin(angles), np.cos(angles)]
        )
        curve = design_matrix @ np.linalg.lstsq(design_matrix, means, rcond=None)[0]
        residual_variance = ((means - curve) ** 2).sum() / (
            HOURS_PER_DAY - design_matrix.shape[1]
        )
        sampling_variance = (variances / sample_sizes).mean()
        residual_weight = (
            1 - sampling_variance / residual_variance
            if residual_variance > sampling_variance
            else 0
        )
        return cls(
            tuple(means.tolist()),
            tuple(np.maximum(curve + residual_weight * (means - curve), 0).tolist()),
        )

    def baseline(self, timestamp: Column | str) -> Column:
        """Return the historical mean count for the UTC hour of ``timestamp``."""
        return F.get(F.lit(list(self.means)), utc_hour(timestamp))

    def forecast(self, timestamp: Column | str) -> Column:
        """Return the forecast count for the UTC hour of ``timestamp``."""
        return F.get(F.lit(list(self.expected)), utc_hour(timestamp))
