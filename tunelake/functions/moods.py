"""Mood labels from a cluster's mean features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HYPE = "High-Energy Hype"
MELANCHOLY = "Melancholy / Low Energy"
CHILL = "Chill / Acoustic"
DANCE = "Dance Party"
BALANCED = "Balanced / Mixed"
UNKNOWN = "Unknown"

# Means are rounded before the strict comparisons so that summation order
# cannot push a mean across a threshold.
MEAN_DECIMALS = 9


def mood_rule(energy: Column, valence: Column, danceability: Column, acousticness: Column) -> Column:
    """The first matching rule, comparisons strict; tempo plays no part.

    energy > 0.7 and valence > 0.6  -> High-Energy Hype
    energy < 0.4 and valence < 0.4  -> Melancholy / Low Energy
    acousticness > 0.5              -> Chill / Acoustic
    danceability > 0.7              -> Dance Party
    otherwise                       -> Balanced / Mixed
    """
    return (
        F.when((energy > 0.7) & (valence > 0.6), F.lit(HYPE))
        .when((energy < 0.4) & (valence < 0.4), F.lit(MELANCHOLY))
        .when(acousticness > 0.5, F.lit(CHILL))
        .when(danceability > 0.7, F.lit(DANCE))
        .otherwise(F.lit(BALANCED))
    )
