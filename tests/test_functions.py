"""Exact rounding against Python's decimal arithmetic, and name folding."""

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from orderlens.functions.exact import exact_mean, percent, round_ratio
from orderlens.functions.text import fold_name, fold_seller_city


def expected_ratio(num, den, scale):
    if den == 0:
        return None
    return (Decimal(num) / Decimal(den)).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)


def test_round_ratio_matches_decimal_half_up(spark):
    rng = random.Random(11)
    cases = []
    for _ in range(2000):
        den = rng.choice([rng.randint(1, 10**6), rng.randint(-10**4, -1), 0, 8, 80, 160, 112])
        num = Decimal(rng.randint(-10**9, 10**9)).scaleb(-2)
        cases.append((num, Decimal(den)))
    # Exact half-way points must round away from zero.
    cases += [(Decimal("0.05"), Decimal(1)), (Decimal("-0.05"), Decimal(1)), (Decimal("22.005"), Decimal(1)),
              (Decimal("2.25"), Decimal(1)), (Decimal("46"), Decimal(160)), (Decimal("7"), Decimal(112))]
    df = spark.createDataFrame(cases, "num decimal(20,2), den decimal(20,0)")
    got = df.select(
        "num", "den",
        round_ratio(F.col("num"), F.col("den"), 1).alias("r1"),
        round_ratio(F.col("num"), F.col("den"), 2).alias("r2"),
    ).collect()
    for r in got:
        assert r.r1 == expected_ratio(r.num, r.den, 1), r
        assert r.r2 == expected_ratio(r.num, r.den, 2), r


def test_percent_and_mean(spark):
    df = spark.createDataFrame([(23, 80, Decimal("0.10"), 20001)], "p long, w long, total decimal(20,2), n long")
    r = df.select(
        percent(F.col("p"), F.col("w"), 1, 4).alias("pct"),
        exact_mean(F.col("total"), F.col("n")).alias("mean"),
        percent(F.col("p"), F.lit(0), 1, 4).alias("none"),
    ).collect()[0]
    assert r.pct == Decimal("28.8") and r.mean == Decimal("0.00") and r.none is None


def test_fold_name():
    assert fold_name("  São   Paulo ") == "sao paulo"
    assert fold_name("SÃO PAULO") == fold_name("sao paulo") == "sao paulo"
    assert fold_name("Itaú\tde  Minas") == "itau de minas"
    assert fold_name(None) is None
    assert fold_seller_city("Rio de Janeiro / RJ") == "rio de janeiro"
    assert fold_seller_city("santo andré/sp") == "santo andre"
    assert fold_seller_city("mogi / guaçu") == "mogi / guacu"
