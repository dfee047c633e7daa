"""Null-safe arithmetic used by the rate and efficiency features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as double; NULL when either is NULL or the denominator is 0."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def shot_attempts(two: str = "two_attempts", three: str = "three_attempts", ft: str = "ft_attempts") -> Column:
    """Field-goal attempts plus 0.44 × free-throw attempts (NULL if any is NULL)."""
    return F.col(two) + F.col(three) + F.lit(0.44) * F.col(ft)
