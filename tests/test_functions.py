"""Column functions: formatting, label cleaning, codes and hospital types."""

import pytest
from pyspark.sql import functions as F

from costlens.functions.codes import code_is_valid, hospital_type, normalize_ccn, pad_code, roll_code, state_of_ccn
from costlens.functions.labels import clean_label, format_compact, format_millions, is_subtotal


def one_col(spark, values, fn, dtype="double"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_format_millions(spark):
    values = [0.0, None, 1000000.0, 1500000.0, 12345678.0, -12345678.0, 1234567.0, 1235567.0]
    assert one_col(spark, values, format_millions) == [
        "0.00", "0.00", "1.00", "1.50", "12.35", "-12.35", "1.23", "1.24"]


def test_format_compact(spark):
    values = [1234.0, 1000.0, 2345678.0, 1234567890.0, 123.0, 12.5, 2.3, 9.99, 0.0, -1234.0, 999.0,
              999999.0, 999999999.0, None]
    assert one_col(spark, values, format_compact) == [
        "1.2K", "1.0K", "2.3M", "1.2B", "123", "12", "2.3", "10.0", "0", "-1.2K", "999",
        "1000.0K", "1000.0M", "0"]


def test_clean_label_and_subtotal(spark):
    names = ["Rev&Exp Total Revenue", "PatRev  Inpatient ", "OpeExp Salaries", "Total Revenue", "SUBTOTAL",
             "Net Income", "GROSS PROFIT", "Sum of Expenses", "Salaries", "Patient Revenue", None]
    assert one_col(spark, names, clean_label, "string")[:4] == ["Total Revenue", "Inpatient", "Salaries",
                                                               "Total Revenue"]
    assert one_col(spark, [None], clean_label, "string") == [""]
    flags = one_col(spark, names[3:], is_subtotal, "string")
    assert flags == [True, True, True, True, True, False, False, False]


def test_codes(spark):
    raw = ["100", " 00101", "1250", "O0100", "ABC", "00100", "123456", None]
    assert one_col(spark, raw, code_is_valid, "string") == [True, True, True, False, False, True, True, None]
    assert one_col(spark, raw[:3], pad_code, "string") == ["00100", "00101", "01250"]


@pytest.mark.parametrize("ccn,expected", [
    ("010001", "Short Term Acute Care"), ("011301", "Critical Access"), ("012000", "Long Term"),
    ("013025", "Rehabilitation"), ("013300", "Children's"), ("014000", "Psychiatric"),
    ("14000", "Psychiatric"), (" 014000 ", "Psychiatric"), ("010900", "Other"), ("015000", "Other"),
    ("010000", "Other"), ("ABC", "Unknown"), (None, "Unknown"),
])
def test_hospital_type(spark, ccn, expected):
    assert one_col(spark, [ccn], hospital_type, "string") == [expected]


def test_state_from_unpadded_number(spark):
    assert one_col(spark, ["14000", "014000"], lambda c: state_of_ccn(normalize_ccn(c)), "string") == ["01", "01"]


def test_prefix_rule_is_offered_separately(spark):
    from costlens.functions.codes import hospital_type_prefix

    got = one_col(spark, ["010001", "330001", "130001", "210001", "050001", "x"], hospital_type_prefix, "string")
    assert got == ["Short Term Acute Care", "Critical Access Hospital", "Swing Bed", "Long Term Care",
                   "Psychiatric", "Unknown"]


def test_codes_of_any_length_roll_down_to_the_hundred(spark):
    codes = ["00101", "99999", "0012345", "12345678", "101", "0012\n", "12a45", None]
    assert one_col(spark, codes, roll_code, "string") == ["00100", "99900", "12300", "12345600", "00100", "00000", None, None]
