"""Numeric helpers for feature values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column) -> Column:
    """Treat NaN as missing."""
    return F.nanvl(value, F.lit(None).cast("double"))


def tempo_fixed_scale(mean_tempo: Column) -> Column:
    """(tempo - 60) / 120 clamped to [0, 1]; NULL stays NULL.

    Applied to an average tempo, after averaging.
    """
    scaled = F.greatest(F.lit(0.0), F.least(F.lit(1.0), (mean_tempo - 60.0) / 120.0))
    return F.when(mean_tempo.isNotNull(), scaled)
