"""Fixed tiers for user ratings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from reelmart.functions.columns import ColumnOrName, column

# Minimum score for each tier in descending order, followed by the fallback tier.
TIER_THRESHOLDS = {"Excellent": 4.5, "Good": 4.0, "Average": 3.0}
LOWEST_TIER = "Poor"


def rating_tier(score: ColumnOrName = "user_rating") -> Column:
    """Return the highest tier whose threshold the score meets. Unrated films get the lowest tier."""
    matching_tiers = [
        when(column(score) >= threshold, tier)
        for tier, threshold in TIER_THRESHOLDS.items()
    ]
    return coalesce(*matching_tiers, lit(LOWEST_TIER))
