"""Chances in draws without replacement, for counts of any size."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = 16                 # up to here the remainder of Stirling's formula comes from a table, then from its series


def _remainder(x: Column) -> Column:
    """ln Gamma(x) less Stirling's formula, for whole x >= 1."""
    table = F.array(*[F.lit(math.lgamma(k) - (k - 0.5) * math.log(k) + k - math.log(2 * math.pi) / 2)
                      for k in range(1, _EXACT + 1)])
    y = 1.0 / (x * x)
    series = (1 / 12 - y * (1 / 360 - y * (1 / 1260 - y / 1680))) / x
    return F.when(x <= _EXACT, F.get(table, (x - 1).cast("int"))).otherwise(series)


def chance_drawn(n: Column, total: Column, drawn: Column) -> Column:
    """Chance that ``drawn`` of ``total`` items, taken at random, include at least one of ``n`` marked ones.

    This is 1 - C(total - n, drawn) / C(total, drawn).  The logarithm of the quotient is put together from
    small terms only, so large counts lose no digits.
    """
    n, drawn, a = n.cast("double"), drawn.cast("double"), total.cast("double") + 1
    rest = a - n - drawn
    log = ((rest - 0.5) * F.log1p(n * drawn / (a * rest)) + drawn * F.log1p(-n / a) + n * F.log1p(-drawn / a)
           + _remainder(a - n) + _remainder(a - drawn) - _remainder(rest) - _remainder(a))
    return F.when(rest < 1, 1.0).otherwise(-F.expm1(log))
