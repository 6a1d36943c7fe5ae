"""Column expressions for cost-report codes, provider numbers and dates.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and are pushed into scans where Spark can.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CODE_WIDTH = 5
CCN_WIDTH = 6
DATE_FORMAT = "MM/dd/yyyy"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _filled(value: Column, width: int) -> Column:
    """Left-pad with zeros up to ``width``; longer values stay whole."""
    return F.lpad(value, F.greatest(F.lit(width), F.length(value)), F.lit("0"))


def code_is_valid(c) -> Column:
    """True when a worksheet line or column code is all digits after trimming."""
    return F.trim(_col(c)).rlike("^[0-9]+$")


def pad_code(c, width: int = CODE_WIDTH) -> Column:
    """Trim and left-pad a code with zeros: ``'100'`` and ``' 00100'`` give ``'00100'``."""
    return _filled(F.trim(_col(c)), width)


def roll_code(c, step: int = 100, width: int = CODE_WIDTH) -> Column:
    """Roll a padded numeric code down to its parent: ``'00101'`` gives ``'00100'``.

    Codes of the usual width are cut as text, which is far cheaper than arithmetic on long decimals.
    """
    code = _col(c)
    n = code.try_cast("decimal(38,0)")
    rolled = _filled((n - n % step).cast("decimal(38,0)").cast("string"), width)
    zeros = len(str(step)) - 1
    if step != 10**zeros or zeros > width:
        return rolled
    usual = (F.length(code) == width) & code.rlike(f"^[0-9]{{{width}}}$")
    return F.when(usual, F.concat(F.substring(code, 1, width - zeros), F.lit("0" * zeros))).otherwise(rolled)


def normalize_ccn(c) -> Column:
    """Provider number trimmed and left-padded with zeros to six characters; a longer one stays whole."""
    return _filled(F.trim(_col(c)), CCN_WIDTH)


def state_of_ccn(ccn) -> Column:
    """State code: the first two characters of the normalised provider number."""
    return F.substring(_col(ccn), 1, 2)


def parse_date(c, fmt: str = DATE_FORMAT) -> Column:
    """Text date to a date; invalid text gives null instead of an error."""
    return F.try_to_date(_col(c), fmt)


def fiscal_year_of(fy_end) -> Column:
    """Fiscal year: the calendar year in which the reporting period ends."""
    return F.year(parse_date(fy_end))


# Hospital type by the last four digits of the provider number, as ranges
# (low, high, label); any other number is 'Other'.
HOSPITAL_TYPE_RANGES = [
    (1, 899, "Short Term Acute Care"),
    (1300, 1399, "Critical Access"),
    (2000, 2299, "Long Term"),
    (3025, 3099, "Rehabilitation"),
    (3300, 3399, "Children's"),
    (4000, 4499, "Psychiatric"),
]


def hospital_type(ccn) -> Column:
    """Hospital type from a provider number.

    The number is normalised first, so leading zeros never matter. A value
    that is not six digits after normalising gives 'Unknown'.
    """
    norm = normalize_ccn(ccn)
    suffix = F.substring(norm, 3, 4).try_cast("int")
    expr = None
    for lo, hi, label in HOSPITAL_TYPE_RANGES:
        cond = suffix.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    expr = expr.otherwise("Other")
    return F.when(norm.rlike("^[0-9]{6}$"), expr).otherwise(F.lit("Unknown"))


def hospital_type_sql_function() -> str:
    """SQL text registering the hospital-type rule as a temporary SQL function.

    ``spark.sql(hospital_type_sql_function())`` lets SQL users call
    ``hospital_type(ccn)`` with the same rule as :func:`hospital_type`.
    """
    cases = " ".join(
        f"WHEN CAST(substring(lpad(trim(ccn), greatest(6, length(trim(ccn))), '0'), 3, 4) AS INT) BETWEEN {lo} AND {hi} "
        f"THEN '{label.replace(chr(39), chr(39) * 2)}'"
        for lo, hi, label in HOSPITAL_TYPE_RANGES
    )
    return (
        "CREATE OR REPLACE TEMPORARY FUNCTION hospital_type(ccn STRING) RETURNS STRING RETURN "
        "CASE WHEN NOT (lpad(trim(ccn), greatest(6, length(trim(ccn))), '0') RLIKE '^[0-9]{6}$') OR ccn IS NULL THEN 'Unknown' "
        f"{cases} ELSE 'Other' END"
    )


# Alternative hospital type by the first two digits of the provider number, as
# (highest prefix, label) checked in order; 13 and 33 are single prefixes.
PREFIX_TYPE_RULES = [
    (2, "Short Term Acute Care"),
    (4, "Rehabilitation"),
    (6, "Psychiatric"),
]


def hospital_type_prefix(ccn) -> Column:
    """Hospital type read from the first two digits (an alternative rule; not the default).

    Prefixes up to 02 acute, up to 04 rehabilitation, up to 06 psychiatric,
    13 swing bed, up to 22 long term care, 33 critical access, else Other;
    a non-numeric number gives 'Unknown'. The two digits are the state code
    under the default rule, so the labels are not comparable with
    :func:`hospital_type`.
    """
    norm = normalize_ccn(ccn)
    prefix = F.substring(norm, 1, 2).try_cast("int")
    expr = None
    for hi, label in PREFIX_TYPE_RULES:
        expr = F.when(prefix <= hi, label) if expr is None else expr.when(prefix <= hi, label)
    expr = (expr.when(prefix == 13, "Swing Bed").when(prefix <= 22, "Long Term Care")
            .when(prefix == 33, "Critical Access Hospital").otherwise("Other"))
    return F.when(norm.rlike("^[0-9]{6}$"), expr).otherwise(F.lit("Unknown"))
