"""Properties of the shared operators: exact ratios, split-independent numbering and running totals."""

import decimal
from decimal import Decimal as D

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from retail_kpis.functions.money import ratio
from retail_kpis.functions.text import normalise
from retail_kpis.operators.ordering import dense_row_number, running_total

money = st.decimals(min_value=D("-99999999.999999"), max_value=D("99999999.999999"), places=6)


def half_away(value: D, places: int) -> D:
    return value.quantize(D(1).scaleb(-places), rounding=decimal.ROUND_HALF_UP)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(money, money), min_size=50, max_size=50))
def test_ratio_matches_exact_decimal_arithmetic(spark, pairs):
    pairs += [(D("12.345"), D("100")), (D("-1.005"), D("1")), (D("1"), D("3")), (D("2"), D("0"))]
    df = spark.createDataFrame(pairs, "n decimal(38,6), d decimal(38,6)")
    got = [r[0] for r in df.select(ratio("n", "d")).collect()]
    with decimal.localcontext() as ctx:
        ctx.prec = 80
        want = [None if d == 0 else half_away(D(100) * n / d, 2) for n, d in pairs]
    assert got == want


def test_numbering_does_not_depend_on_the_split(spark):
    rows = [(i % 7, f"k{i:03d}") for i in range(300)]
    base = spark.createDataFrame(rows, "a int, b string")
    results = []
    for parts in (1, 3, 11):
        df = dense_row_number(base.repartition(parts), [F.col("a"), F.col("b")], "id", partitions=5)
        results.append(sorted((r["id"], r["a"], r["b"]) for r in df.collect()))
    assert results[0] == results[1] == results[2]
    assert [r[0] for r in results[0]] == list(range(1, 301))
    assert [(r[1], r[2]) for r in results[0]] == sorted((a, b) for a, b in rows)


def test_running_total_equals_prefix_sums(spark):
    rows = [(i, D(i % 13) + D("0.25")) for i in range(200)]
    df = spark.createDataFrame(rows, "k int, v decimal(10,2)").repartition(4)
    got = {r["k"]: r["cum"] for r in running_total(df, [F.desc("v"), F.asc("k")], "v", "cum", 6).collect()}
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    acc = D(0)
    for k, v in ordered:
        acc += v
        assert got[k] == acc


def test_text_normalisation_ignores_case_padding_and_accent_form():
    assert normalise("  José   PÉREZ ") == normalise("josé pérez") == "josé pérez"
    assert normalise(None) is None
