"""Label cleaning, subtotal detection and number formatting as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefixes that code-name labels carry to say which statement they belong to:
# patient revenue, revenue and expenses, operating expenses.
LABEL_PREFIXES = ["PatRev ", "Rev&Exp ", "OpeExp "]

# Words that mark a statement line as a total of other lines (matched in lower case).
SUBTOTAL_WORDS = ["total", "subtotal", "net ", "gross", "sum of"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _regex_escape(text: str) -> str:
    out = []
    for ch in text:
        out.append("\\" + ch if ch in r".^$*+?()[]{}|\&" else ch)
    return "".join(out)


def strip_prefix(c, prefixes=None) -> Column:
    """Remove one leading prefix (case-sensitive) from an already trimmed label."""
    prefixes = LABEL_PREFIXES if prefixes is None else prefixes
    pattern = "^(" + "|".join(_regex_escape(p) for p in prefixes) + ")"
    return F.regexp_replace(_col(c), pattern, "")


def clean_label(c, prefixes=None) -> Column:
    """Trim, drop a known statement prefix, trim again; null gives ''."""
    return F.coalesce(F.trim(strip_prefix(F.trim(_col(c)), prefixes)), F.lit(""))


def is_subtotal(c) -> Column:
    """True when the lower-cased, trimmed label names a total line; null gives false."""
    low = F.lower(F.trim(_col(c)))
    cond = None
    for word in SUBTOTAL_WORDS:
        part = low.contains(word)
        cond = part if cond is None else (cond | part)
    return F.coalesce(cond, F.lit(False))


def _plain_number(c: Column, decimals: int) -> Column:
    return F.regexp_replace(F.format_number(c, decimals), ",", "")


def format_millions(c) -> Column:
    """Amount in millions with two decimals and no separators; null and 0 give '0.00'."""
    v = _col(c).cast("double")
    return F.when(v.isNull() | (v == 0), F.lit("0.00")).otherwise(_plain_number(v / 1e6, 2))


def format_compact(c) -> Column:
    """Compact amount: one decimal with B, M or K suffix; whole below 1000 and from 10; else one decimal."""
    v = _col(c).cast("double")
    a = F.abs(v)
    return (
        F.when(v.isNull() | (v == 0), F.lit("0"))
        .when(a >= 1e9, F.concat(_plain_number(v / 1e9, 1), F.lit("B")))
        .when(a >= 1e6, F.concat(_plain_number(v / 1e6, 1), F.lit("M")))
        .when(a >= 1e3, F.concat(_plain_number(v / 1e3, 1), F.lit("K")))
        .when(a >= 10, _plain_number(v, 0))
        .otherwise(_plain_number(v, 1))
    )


def format_kpi(value, unit) -> Column:
    """KPI value for display by its unit: '%' and days with one decimal, '$' whole, else two decimals; null as 'N/A'."""
    v = _col(value)
    u = _col(unit)
    text = (
        F.when(u == "%", F.concat(_plain_number(v, 1), F.lit("%")))
        .when(u == "days", F.concat(_plain_number(v, 1), F.lit(" days")))
        .when(u == "$", F.concat(F.lit("$"), F.format_number(v, 0)))
        .when(u == "$M", F.concat(F.lit("$"), _plain_number(v, 2), F.lit("M")))
        .otherwise(_plain_number(v, 2))
    )
    return F.when(v.isNull(), F.lit("N/A")).otherwise(text)


def category_or_other(c, default: str = "Other") -> Column:
    """Blank or null category replaced by a default label."""
    v = _col(c)
    return F.when(v.isNull() | (F.trim(v) == ""), F.lit(default)).otherwise(v)


def compose_account(fund, label) -> Column:
    """Account name from a fund and a label: words joined by '_', punctuation removed.

    ``compose_account('General Fund', 'Cash on hand, in banks')`` gives
    ``'General_Fund_Cash_on_hand_in_banks'``. A null part gives null.
    """
    def words(x):
        return F.regexp_replace(F.trim(F.regexp_replace(_col(x), "[^A-Za-z0-9 ]", "")), "\\s+", "_")

    return F.concat(words(fund), F.lit("_"), words(label))
