"""Credit policy rules applied to a default probability.

Tier cut-offs are fixed; the decision follows the model's threshold; the
credit-limit factor follows the tier, not the decision.  A NULL or NaN
probability gives NULL everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Risk tiers by probability of default: (tier, lower bound), highest first.
TIER_CUTOFFS = [("very_high", 0.6), ("high", 0.4), ("medium", 0.2)]
LOWEST_TIER = "low"
# Share of the requested credit limit granted per tier.
LIMIT_FACTORS = {"low": 1.0, "medium": 0.75, "high": 0.40, "very_high": 0.0}
# Decision bands around the threshold t: approve below 0.7 t, decline above 1.5 t.
APPROVE_BELOW = 0.7
DECLINE_ABOVE = 1.5


def _missing(p: Column) -> Column:
    return p.isNull() | F.isnan(p)


def risk_tier(prob: str | Column) -> Column:
    p = F.col(prob) if isinstance(prob, str) else prob
    expr = F.when(_missing(p), F.lit(None).cast("string"))
    for tier, low in TIER_CUTOFFS:
        expr = expr.when(p >= F.lit(low), F.lit(tier))
    return expr.otherwise(F.lit(LOWEST_TIER))


def credit_decision(prob: str | Column, threshold: float | Column | None) -> Column:
    """Decision bands around the threshold; no threshold (no defaulters seen) gives NULL."""
    p = F.col(prob) if isinstance(prob, str) else prob
    if threshold is None:
        return F.lit(None).cast("string")
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return (F.when(_missing(p), F.lit(None).cast("string"))
            .when(p < t * F.lit(APPROVE_BELOW), F.lit("APPROVE"))
            .when(p > t * F.lit(DECLINE_ABOVE), F.lit("DECLINE"))
            .otherwise(F.lit("MANUAL_REVIEW")))


def credit_limit_factor(tier: str | Column) -> Column:
    t = F.col(tier) if isinstance(tier, str) else tier
    lookup = F.create_map(*[x for k, v in LIMIT_FACTORS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(lookup, t)
