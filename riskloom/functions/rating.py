"""The premium rating transform as column expressions.

A quote is priced from six inputs: age, region risk zone, vehicle age,
coverage, deductible and credit score. Missing inputs (null or NaN) take the
defaults below. Factors are looked up from bands, multiplied left to right
into a base premium, then adjusted by a credit multiplier. Everything is
built-in column arithmetic, so a whole table of quotes prices inside one
generated-code stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.rounding import round_exact

# Defaults for missing inputs.
DEFAULT_AGE = 35.0
DEFAULT_ZONE = 3.0
DEFAULT_VEHICLE_AGE = 3.0
DEFAULT_COVERAGE = 100000.0
DEFAULT_DEDUCTIBLE = 500.0
DEFAULT_CREDIT = 700.0

BASE_RATE = 800.0

# Location factor for region risk zones 1 to 5; any other zone gives 1.0.
ZONE_FACTORS = {1: 0.85, 2: 0.95, 3: 1.0, 4: 1.15, 5: 1.35}


def with_default(c: Column, default: float) -> Column:
    """The value as a double, or ``default`` when it is null or NaN."""
    d = c.cast("double")
    return F.coalesce(F.nanvl(d, F.lit(None).cast("double")), F.lit(default))


def first_item(c: Column) -> Column:
    """First element of an array input (null for an empty array)."""
    return F.get(c, 0)


def age_factor(age: Column) -> Column:
    return (
        F.when(age < 25, 1.4)
        .when(age < 30, 1.1)
        .when(age <= 65, 1.0)
        .when(age <= 75, 1.2)
        .otherwise(1.5)
    )


def location_factor(zone: Column) -> Column:
    out = F.when(zone == F.lit(1.0), ZONE_FACTORS[1])
    for z in (2, 3, 4, 5):
        out = out.when(zone == F.lit(float(z)), ZONE_FACTORS[z])
    return out.otherwise(1.0)


def vehicle_age_factor(years: Column) -> Column:
    return F.when(years <= 2, 1.15).when(years <= 5, 1.0).when(years <= 10, 0.9).otherwise(0.85)


def coverage_factor(coverage: Column) -> Column:
    raw = F.lit(0.8) + (coverage / F.lit(500000.0)) * F.lit(0.4)
    return F.greatest(F.lit(0.8), F.least(F.lit(1.4), raw))


def deductible_credit(deductible: Column) -> Column:
    raw = F.lit(1.0) - deductible / F.lit(5000.0)
    return F.greatest(F.lit(0.7), F.least(F.lit(1.0), raw))


def credit_adjustment(score: Column) -> Column:
    return F.when(score >= 800, 0.85).when(score >= 700, 1.0).when(score >= 600, 1.15).otherwise(1.35)


def quote_columns(
    age: Column,
    zone: Column,
    vehicle_age: Column,
    coverage: Column,
    deductible: Column,
    credit_score: Column,
) -> dict[str, Column]:
    """The eight quote outputs, in declared order, for raw input columns."""
    a = with_default(age, DEFAULT_AGE)
    z = with_default(zone, DEFAULT_ZONE)
    v = with_default(vehicle_age, DEFAULT_VEHICLE_AGE)
    c = with_default(coverage, DEFAULT_COVERAGE)
    d = with_default(deductible, DEFAULT_DEDUCTIBLE)
    s = with_default(credit_score, DEFAULT_CREDIT)
    fa, fl, fv, fc, fd = age_factor(a), location_factor(z), vehicle_age_factor(v), coverage_factor(c), deductible_credit(d)
    base = round_exact(F.lit(BASE_RATE) * fa * fl * fv * fc * fd)
    annual = round_exact(base * credit_adjustment(s))
    monthly = round_exact(annual / F.lit(12.0))
    return {
        "age_factor": fa,
        "location_factor": fl,
        "vehicle_age_factor": fv,
        "coverage_factor": fc,
        "deductible_credit": fd,
        "estimated_base_premium": base,
        "estimated_monthly_premium": monthly,
        "estimated_annual_premium": annual,
    }


def price(
    df: DataFrame,
    age: str | Column | None = "age",
    zone: str | Column | None = "region_risk_zone",
    vehicle_age: str | Column | None = "vehicle_age",
    coverage: str | Column | None = "requested_coverage",
    deductible: str | Column | None = "requested_deductible",
    credit_score: str | Column | None = "credit_score",
) -> DataFrame:
    """Add the eight quote columns to ``df``.

    Each input names a column, gives a column expression, or is ``None`` when
    the input is absent, in which case its default is used.
    """

    def resolve(x: str | Column | None) -> Column:
        if x is None:
            return F.lit(None).cast("double")
        return F.col(x) if isinstance(x, str) else x

    cols = quote_columns(*(resolve(x) for x in (age, zone, vehicle_age, coverage, deductible, credit_score)))
    return df.withColumns(cols)
