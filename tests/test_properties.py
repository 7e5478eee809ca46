"""Property tests: the column expressions against plain-Python statements of
the same rules, on generated values including zeros, NaN and NULL."""

import math
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from barlake.functions import daily_return, price_direction

prices = st.one_of(
    st.none(),
    st.just(0.0),
    st.just(float("nan")),
    st.floats(min_value=0.0001, max_value=100000, allow_nan=False).map(lambda x: round(x, 4)),
)


def expected_return(o, c):
    if o is None or c is None or o == 0:
        return None
    raw = (c - o) / o * 100
    if math.isnan(raw):
        return raw
    return float(Decimal(repr(raw)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))


def expected_direction(c, p):
    if c is None or p is None:
        return None
    d = c - p
    if math.isnan(d):
        return "UNCHANGED"
    return "DOWN" if d < 0 else "UP" if d > 0 else "UNCHANGED"


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(prices, prices), min_size=1, max_size=200))
def test_return_and_direction_rules(spark, pairs):
    df = spark.createDataFrame(pairs, "open double, close double")
    rows = df.select(
        "open", "close", daily_return("open", "close").alias("r"), price_direction("close", "open").alias("d")
    ).collect()
    for row in rows:
        want = expected_return(row["open"], row["close"])
        got = row["r"]
        if want is None:
            assert got is None
        elif math.isnan(want):
            assert math.isnan(got)
        else:
            assert got == want
        assert row["d"] == expected_direction(row["close"], row["open"])
