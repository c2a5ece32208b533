"""Derived bands over credit and risk scores. A null score gives a null band."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.rounding import round_scaled


def credit_tier(score: Column) -> Column:
    """A (>= 800), B (>= 740), C (>= 670), D (>= 580), else F."""
    return (
        F.when(score.isNull(), F.lit(None).cast("string"))
        .when(score >= 800, "A")
        .when(score >= 740, "B")
        .when(score >= 670, "C")
        .when(score >= 580, "D")
        .otherwise("F")
    )


def risk_segment(score: Column) -> Column:
    """low (< 40), medium (< 70), else high."""
    return (
        F.when(score.isNull(), F.lit(None).cast("string"))
        .when(score < 40, "low")
        .when(score < 70, "medium")
        .otherwise("high")
    )


def underwriting_tier(score: Column) -> Column:
    """preferred (< 30), standard (< 50), substandard (< 70), else decline."""
    return (
        F.when(score.isNull(), F.lit(None).cast("string"))
        .when(score < 30, "preferred")
        .when(score < 50, "standard")
        .when(score < 70, "substandard")
        .otherwise("decline")
    )


def credit_risk_score(score: Column) -> Column:
    """``100 - (score - 300) / 5.5`` clamped to [0, 100], one decimal."""
    raw = F.lit(100.0) - (score.cast("double") - F.lit(300.0)) / F.lit(5.5)
    clamped = F.greatest(F.lit(0.0), F.least(F.lit(100.0), raw))
    return F.when(score.isNull(), F.lit(None).cast("double")).otherwise(round_scaled(clamped, 1))
