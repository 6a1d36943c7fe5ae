"""Guarded arithmetic for financial ratios.

Under ANSI mode a plain division by zero raises; every ratio here is defined
instead to be null when its denominator gives no meaningful base.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num, den, scale: float = 1.0, guard: str = "positive") -> Column:
    """``num / den * scale`` with a guard on the denominator.

    guard='positive': null unless den > 0 (the KPI convention).
    guard='nonzero': null when den is 0 or null.
    """
    n, d = _col(num), _col(den)
    ok = d > 0 if guard == "positive" else d != 0
    return F.when(ok, F.try_divide(n, d) * F.lit(scale))


def pct(num, den, guard: str = "positive") -> Column:
    """Percentage ratio, null when the denominator fails the guard."""
    return ratio(num, den, 100.0, guard)


def growth_pct(current, prior) -> Column:
    """Growth over a prior value as a percentage of its absolute size; null when prior is 0 or null."""
    c, p = _col(current), _col(prior)
    return F.when(p != 0, (c - p) / F.abs(p) * 100.0)
