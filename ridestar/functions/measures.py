"""Ride measures in their two forms.

The exploratory form works on doubles, is unrounded, and follows IEEE
arithmetic: a zero duration gives an infinite speed (or NaN when the
distance is zero too), a missing distance gives a missing ``long_ride``.

The warehouse form works on exact decimals, guards zero durations with
NULL, treats a missing distance as not long, and rounds half away from zero
to the scale of its stored type.  A result too large for that type raises,
so an impossible ride fails the load instead of being stored truncated.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridestar.functions.rules import EXPLORATORY_PROMO_RULES, LONG_RIDE_KM, PromoRule

INF = float("inf")
NAN = float("nan")

SPEED_TYPE = "decimal(10,2)"
REVENUE_TYPE = "decimal(10,4)"
DISCOUNT_TYPE = "decimal(10,2)"


def ieee_divide(num: Column, den: Column) -> Column:
    """``num / den`` with IEEE results for a zero denominator (+-Inf, NaN)."""
    by_zero = (
        F.when(num > 0, F.lit(INF))
        .when(num < 0, F.lit(-INF))
        .when(num == 0, F.lit(NAN))
    )
    return F.when(den == 0, by_zero).otherwise(num / den)


def speed_kmh(distance_km: Column, duration_min: Column) -> Column:
    """Kilometres per hour, unrounded."""
    return ieee_divide(distance_km, duration_min / 60)


def revenue_per_min(fare: Column, duration_min: Column) -> Column:
    """Fare per minute, unrounded."""
    return ieee_divide(fare, duration_min)


def long_ride(distance_km: Column, threshold: float = LONG_RIDE_KM) -> Column:
    """Strictly longer than the threshold; a missing distance stays missing."""
    return distance_km > threshold


def discount_amount(
    promo_code: Column, fare: Column, rules: Iterable[PromoRule] = EXPLORATORY_PROMO_RULES
) -> Column:
    """Estimated discount in USD, unrounded.

    The fare is already net of the promotion, so a percentage code gave
    ``fare / (1 - rate) - fare``; a fixed code gave its amount whatever the
    fare; any other code gave nothing.  Codes match exactly.
    """
    result = None
    for rule in rules:
        if rule.kind == "PERCENTAGE":
            value = fare / (1.0 - rule.rate) - fare
        elif rule.kind == "FIXED":
            value = F.lit(float(rule.amount))
        else:
            value = F.lit(0.0)
        cond = promo_code == rule.code
        result = F.when(cond, value) if result is None else result.when(cond, value)
    return F.lit(0.0) if result is None else result.otherwise(F.lit(0.0))


def fact_speed_kmh(distance_km: Column, duration_min: Column) -> Column:
    """Exact ``distance * 60 / duration`` to 2 places; NULL for a NULL or zero duration."""
    return F.when(duration_min != 0, (distance_km * 60 / duration_min).cast(SPEED_TYPE))


def fact_revenue_per_min(fare: Column, duration_min: Column) -> Column:
    """Exact ``fare / duration`` to 4 places; NULL for a NULL or zero duration."""
    return F.when(duration_min != 0, (fare / duration_min).cast(REVENUE_TYPE))


def fact_long_ride(distance_km: Column, threshold: float = LONG_RIDE_KM) -> Column:
    """Strictly longer than the threshold; a missing distance counts as not long."""
    return F.coalesce(distance_km > threshold, F.lit(False))


def fact_discount_amount(fare: Column, promo_type: Column, percent: Column, fixed_amount: Column) -> Column:
    """Exact discount from a joined promotion rule, to 2 places.

    ``promo_type``, ``percent`` and ``fixed_amount`` come from the rule of
    the ride's code; a code without a rule has NULL there and gets 0.00.
    """
    zero = F.lit(0).cast(DISCOUNT_TYPE)
    return (
        F.when(promo_type == "PERCENTAGE", (fare / (F.lit(1) - percent) - fare).cast(DISCOUNT_TYPE))
        .when(promo_type == "FIXED", fixed_amount.cast(DISCOUNT_TYPE))
        .otherwise(zero)
    )
