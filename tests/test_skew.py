"""Skewed input built here (made up for the test): one carrier holds a third
of the flights and one row is copied many times.  Results must equal a
plain-Python computation over the same rows."""

import random
from collections import Counter, defaultdict

from tarmac.operators import quality
from tarmac.operators.cleaning import flight_view
from tarmac.plans.reports import all_reports
from tests.conftest import raw_rows

REASONS = {"A": "carrier", "B": "weather", "C": "NAS", "D": "security"}


def _rows(n=3000, seed=7):
    rnd = random.Random(seed)
    carriers = ["HOT"] + [f"C{i}" for i in range(20)] + ["QK ", ""]
    airports = ["BIG"] + [f"A{i:02d}" for i in range(40)] + [""]
    out = []
    for i in range(n):
        carrier = "HOT" if i % 3 == 0 else rnd.choice(carriers)
        cancelled = "1" if rnd.random() < 0.05 else rnd.choice(["0", "0", "true"])
        out.append({
            "unique_carrier": carrier,
            "origin": "BIG" if rnd.random() < 0.3 else rnd.choice(airports),
            "dest": rnd.choice(airports),
            "arr_delay": rnd.choice(["NA", "", "5.0", " 7"] + [str(rnd.randint(-20, 90)) for _ in range(8)]),
            "dep_delay": rnd.choice(["NA"] + [str(rnd.randint(-10, 60)) for _ in range(4)]),
            "taxi_in": rnd.choice(["NA", "+3", "007"] + [str(rnd.randint(1, 30)) for _ in range(4)]),
            "taxi_out": rnd.choice(["NA", "-0"] + [str(rnd.randint(1, 40)) for _ in range(4)]),
            "cancelled": cancelled,
            "cancellation_code": rnd.choice(["A", "B", "C", "D", "", "NA", "E", "a"]),
        })
    hot_copy = dict(out[0])
    out.extend([hot_copy] * (n // 3))
    return out


def _int(text):
    if text is None or not text or text.strip() != text:
        return None
    body = text[1:] if text[0] in "+-" else text
    if not body.isdigit():
        return None
    v = int(text)
    return v if -(2 ** 31) <= v < 2 ** 31 else None


def _brute(rows, k=3):
    on = defaultdict(lambda: [0, 0])
    taxi = defaultdict(lambda: [0, 0])
    reasons = Counter()
    for r in rows:
        carrier = r["unique_carrier"] or None
        arr = _int(r["arr_delay"])
        if carrier is not None and arr is not None:
            on[carrier][0] += arr <= 10
            on[carrier][1] += 1
        for airport, m in ((r["origin"] or None, _int(r["taxi_out"])), (r["dest"] or None, _int(r["taxi_in"]))):
            if airport is not None and m is not None:
                taxi[airport][0] += m
                taxi[airport][1] += 1
        if r["cancelled"] == "1" and r["cancellation_code"] != "NA":
            reasons[REASONS.get(r["cancellation_code"], "no reason given")] += 1
    out = set()
    for name, table in (("on_schedule", on), ("taxi", taxi)):
        scored = [(key, a / b) for key, (a, b) in table.items()]
        high = sorted(scored, key=lambda p: (-p[1], p[0].encode()))[:k]
        low = sorted(scored, key=lambda p: (p[1], [-b for b in p[0].encode()] + [1]))[:k]
        out |= {(name, "highest", i + 1, key, v) for i, (key, v) in enumerate(high)}
        out |= {(name, "lowest", i + 1, key, v) for i, (key, v) in enumerate(low)}
    if reasons:
        reason, count = sorted(reasons.items(), key=lambda p: (-p[1], p[0].encode()))[0]
        out.add(("cancellation", "highest", 1, reason, float(count)))
    return out


def test_all_reports_under_skew(spark):
    rows = _rows()
    got = {tuple(r) for r in all_reports(flight_view(raw_rows(spark, rows).repartition(7))).collect()}
    assert got == _brute(rows)


def test_hot_duplicate_row(spark):
    rows = _rows()
    df = raw_rows(spark, rows).repartition(5)
    copies = max(r.copies for r in quality.duplicate_rows(df).collect())
    assert copies == Counter(tuple(sorted(r.items())) for r in rows).most_common(1)[0][1]
    got = quality.row_quality(df).collect()[0]
    distinct = {tuple(sorted(r.items())) for r in rows}
    assert got.n_rows == len(rows) and got.n_repeated == len(rows) - len(distinct)
