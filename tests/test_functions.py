"""Column expressions: CPU speed, sentence case, policy, host keys."""

import pytest
from pyspark.sql import functions as F

from fleetplan.functions.cpu import cpu_speed_mhz
from fleetplan.functions.text import host_key, sentence_case, strip_trailing_separator
from fleetplan.plans.reconcile import consolidation_policy, label_hardware_abstraction

SPEEDS = [
    ("2.40GHz", 2400), ("2.50GHz", 2500), ("2.13GHz", 2130),
    ("Intel(R) Xeon(R) CPU E7- 4870  @ 2.40GHz", 2400), ("Intel(R) Xeon(R) CPU E7- 4870 @ 2.40GHz", None),
    ("2600", 2600), ("2400.0", 2400), (" 2200 ", 2200), ("+2600", 2600), ("-2.5", -2),
    ("2.60GHz", None), ("2,40 GHz", None), ("3.1 GHz", None), ("n/a", None), ("", None), (None, None),
    ("2.40ghz", None), ("99999999999999999999", None), ("2400.", None),
]


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r.out for r in df.select(expr(F.col("v")).alias("out")).collect()]


def test_cpu_speed(spark):
    got = one_column(spark, [v for v, _ in SPEEDS], cpu_speed_mhz)
    assert got == [m for _, m in SPEEDS]


@pytest.mark.parametrize(
    "value,expected",
    [("CUSTOMER db", "Customer db"), ("web tier", "Web tier"), (" lead", " lead"), ("", ""),
     ("äBC", "Äbc"), ("x", "X"), (None, None)],
)
def test_sentence_case(spark, value, expected):
    assert one_column(spark, [value], sentence_case) == [expected]


def test_sentence_case_is_idempotent(spark):
    values = ["CUSTOMER db", "web tier", " lead", "DRM batch", "a, b, "]
    once = one_column(spark, values, sentence_case)
    assert one_column(spark, once, sentence_case) == once


@pytest.mark.parametrize(
    "purpose,policy",
    [("Customer billing", "One"), ("Billing drm", "One"), ("Big customer", "Many"),
     ("Drm batch", "Many"), ("", "Many")],
)
def test_consolidation_policy(spark, purpose, policy):
    assert one_column(spark, [purpose], consolidation_policy) == [policy]


def test_hardware_labels(spark):
    df = spark.createDataFrame(
        [(None, "VMware Virtual Platform"), ("", None), ("VMGuest", "x"), ("", "vmware  virtual platform")],
        "hardware_abstraction string, server_model string",
    )
    got = [r.l for r in df.select(label_hardware_abstraction().alias("l")).collect()]
    assert got == ["Vmguest", "Bare-metal", "VMGuest", "Bare-metal"]


def test_host_key_and_separator(spark):
    assert one_column(spark, [" KX1db07 ", "tbd", None], host_key) == ["kx1db07", "tbd", None]
    assert one_column(spark, ["a, b, ", "a, ", ", , ", "a"], strip_trailing_separator) == ["a, b", "a", ", ", "a"]


def test_sql_templates_equal_column_functions(spark):
    from fleetplan.functions import text

    values = ["CUSTOMER db", " lead", "", None, "a, b, ", ", ", "äBC, "]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    pairs = [
        (text.SENTENCE_CASE_SQL, text.sentence_case(F.col("v"))),
        (text.BLANK_SENTENCE_CASE_SQL, text.sentence_case(F.coalesce(F.col("v"), F.lit("")))),
        (text.STRIP_SEPARATOR_SQL, text.strip_trailing_separator(F.col("v"))),
    ]
    for template, column in pairs:
        got = df.select(F.expr(template.format(c="v")).alias("a"), column.alias("b")).collect()
        assert all(r.a == r.b for r in got), template
    nums = spark.createDataFrame([(float("nan"),), (1.5,), (None,)], "x double")
    got = nums.select(F.expr(text.NAN_TO_NULL_SQL.format(c="x")).alias("a"), text.nan_to_null("x").alias("b")).collect()
    assert [r.a for r in got] == [r.b for r in got] == [None, 1.5, None]
