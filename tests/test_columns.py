from pyspark.sql import functions as F

from tarmac.functions.columns import (
    blank_to_null,
    cancellation_code_text,
    cancelled_flag,
    int32_or_null,
    reason_label,
)


def _eval(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v STRING")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_integer_rule_accepts_sign_digits_in_range(spark):
    values = ["5", "+5", "-5", "007", "2147483647", "-2147483648", "-0", "+12"]
    assert _eval(spark, values, int32_or_null) == [5, 5, -5, 7, 2147483647, -2147483648, 0, 12]


def test_integer_rule_rejects_everything_else(spark):
    values = ["NA", "", " 7", "12 ", "5.0", "1e1", "na", "N/A", "2147483648", "-2147483649", "5\n", None, "+", "--5"]
    assert _eval(spark, values, int32_or_null) == [None] * len(values)


def test_blank_keys_become_null_but_text_is_kept(spark):
    assert _eval(spark, ["", "QK ", " Q", "ML (1)", None], blank_to_null) == [None, "QK ", " Q", "ML (1)", None]


def test_cancelled_only_for_exact_one(spark):
    assert _eval(spark, ["1", "0", "true", " 1", "", None], cancelled_flag) == [True, False, False, False, False,
                                                                                False]


def test_cancellation_code_text(spark):
    assert _eval(spark, ["NA", None, "", "A", " B", "na"], cancellation_code_text) == [None, "", "", "A", " B", "na"]


def test_reason_labels_are_exact(spark):
    got = _eval(spark, ["A", "B", "C", "D", "", "E", "a", " B", None], reason_label)
    assert got == ["carrier", "weather", "NAS", "security", "no reason given", "no reason given",
                   "no reason given", "no reason given", None]
