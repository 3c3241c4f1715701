"""Tail probabilities of test statistics, as Spark column expressions.

The chi-square and normal tails call Apache Commons Math, which ships
with Spark, through ``reflect``; the Kolmogorov distribution is a
truncated alternating series.  All run on the executors with no Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

KS_SERIES_TERMS = 200
KS_THETA_TERMS = 20
KS_SWITCH = 1.0


def normal_two_sided_p(z: Column) -> Column:
    """2 * (1 - Phi(|z|)) = erfc(|z| / sqrt(2))."""
    arg = F.abs(z) / F.lit(2.0 ** 0.5)
    return F.reflect(F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"),
                     arg.cast("double")).cast("double")


def chi_square_upper_p(statistic: Column, dof: Column) -> Column:
    """Upper tail of the chi-square distribution: Q(dof / 2, statistic / 2)."""
    return F.reflect(F.lit("org.apache.commons.math3.special.Gamma"), F.lit("regularizedGammaQ"),
                     (dof / F.lit(2.0)).cast("double"),
                     (statistic / F.lit(2.0)).cast("double")).cast("double")


def kolmogorov_q(lam: Column) -> Column:
    """Q(lambda) = 2 * sum_{k>=1} (-1)^(k-1) exp(-2 k^2 lambda^2), clipped to [0, 1]; 1 at 0.

    The alternating series converges slowly for small lambda, so below
    ``KS_SWITCH`` the equivalent theta-function form
    ``1 - sqrt(2 pi) / lambda * sum_{k>=1} exp(-(2k-1)^2 pi^2 / (8 lambda^2))`` is used.
    """
    alternating = F.aggregate(
        F.sequence(F.lit(1), F.lit(KS_SERIES_TERMS)), F.lit(0.0),
        lambda acc, k: acc + F.when(k % 2 == 1, F.lit(1.0)).otherwise(F.lit(-1.0))
        * F.exp(F.lit(-2.0) * k * k * lam * lam))
    theta = F.aggregate(
        F.sequence(F.lit(1), F.lit(KS_THETA_TERMS)), F.lit(0.0),
        lambda acc, k: acc + F.exp(-((F.lit(2.0) * k - 1) ** 2) * F.lit(math.pi ** 2) / (F.lit(8.0) * lam * lam)))
    small = F.lit(1.0) - F.lit(math.sqrt(2 * math.pi)) / lam * theta
    q = F.when(lam < F.lit(KS_SWITCH), small).otherwise(F.lit(2.0) * alternating)
    return F.when(lam == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), q)))
