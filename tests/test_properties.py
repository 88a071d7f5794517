"""Generated inputs against brute-force Python versions of the rules."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarmac.functions.columns import int32_or_null
from tarmac.operators.ranking import extremes

_INT = re.compile(r"[+-]?[0-9]+")


def brute_int(text):
    if text is None or not _INT.fullmatch(text):
        return None
    value = int(text)
    return value if -(2 ** 31) <= value < 2 ** 31 else None


token = st.one_of(
    st.none(),
    st.integers(min_value=-(2 ** 33), max_value=2 ** 33).map(str),
    st.text(alphabet=st.sampled_from(list("+-0123456789 .eNA\t")), max_size=12),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(token, min_size=1, max_size=40))
def test_integer_rule_matches_brute_force(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, v STRING")
    got = [r[0] for r in df.orderBy("i").select(int32_or_null("v")).collect()]
    assert got == [brute_int(v) for v in values]


def brute_extremes(pairs, k):
    ranked = [(key, m) for key, m in pairs if m is not None]
    high = sorted(ranked, key=lambda p: (-p[1], p[0].encode()))[:k]
    low = sorted(ranked, key=lambda p: (p[1], [-b for b in p[0].encode()] + [1]))[:k]
    out = [("highest", i + 1, key, m) for i, (key, m) in enumerate(high)]
    out += [("lowest", i + 1, key, m) for i, (key, m) in enumerate(low)]
    return sorted(out)


keys = st.text(alphabet=st.sampled_from(list("AaBb9 (1)")), min_size=1, max_size=4)


@settings(max_examples=25, deadline=None)
@given(st.dictionaries(keys, st.one_of(st.none(), st.sampled_from([0.0, 0.25, 0.5, 1.0])), min_size=0, max_size=12),
       st.integers(min_value=1, max_value=4))
def test_extremes_match_brute_force(spark, metrics, k):
    df = spark.createDataFrame(list(metrics.items()), "key STRING, m DOUBLE")
    got = sorted(tuple(r) for r in extremes(df, "key", "m", k).select("side", "rank", "key", "m").collect())
    assert got == brute_extremes(metrics.items(), k)
    by_year = extremes(df.withColumn("y", F.lit(1)), "key", "m", k, by=["y"]).select("side", "rank", "key", "m")
    assert sorted(tuple(r) for r in by_year.collect()) == got


REASON_BY_CODE = {"A": "carrier", "B": "weather", "C": "NAS", "D": "security"}
codes = st.one_of(st.none(), st.sampled_from(["A", "B", "C", "D", "", "NA", "E", "a", " B", "na"]))
flags = st.one_of(st.none(), st.sampled_from(["1", "0", "true", " 1"]))
