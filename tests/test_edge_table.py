"""Every core measure and report on the hand-checked edge table."""

from fractions import Fraction
from tarmac.operators.cleaning import flight_view
from tarmac.operators.punctuality import delay_probability, on_schedule_probability
from tarmac.operators.taxi import avg_taxi, avg_taxi_as_coded
from tarmac.plans.reports import (
    all_reports,
    delay_report,
    on_schedule_report,
    taxi_report,
    taxi_report_as_coded,
    top_cancellation_reason,
)


def _ratios(df, key, num, den):
    return {r[key]: (r[num], r[den]) for r in df.collect()}


def test_on_schedule_counts(edge_raw):
    got = _ratios(on_schedule_probability(flight_view(edge_raw)), "carrier", "n_on_schedule", "n_measured")
    assert got == {"AA": (2, 3), "HA": (2, 2), "ML": (0, 1), "ML (1)": (1, 2), "UA": (1, 1)}


def test_delay_counts(edge_raw):
    got = _ratios(delay_probability(flight_view(edge_raw)), "carrier", "n_delayed", "n_flights")
    assert got == {"9E": (0, 6), "AA": (2, 4), "HA": (0, 2), "ML": (1, 1), "ML (1)": (2, 2), "UA": (1, 4)}
    probs = {r.carrier: r.probability for r in delay_probability(flight_view(edge_raw)).collect()}
    assert probs["9E"] == 0.0


def test_documented_taxi(edge_raw):
    got = _ratios(avg_taxi(flight_view(edge_raw)), "airport", "total_minutes", "n_measured")
    assert got == {"BFF": (3, 2), "CYS": (3, 2), "JFK": (82, 4), "LAX": (40, 6), "ORD": (47, 4)}


def test_as_coded_taxi(edge_raw):
    got = _ratios(avg_taxi_as_coded(flight_view(edge_raw)), "airport", "total_minutes", "n_movements")
    assert got == {"BFF": (3, 2), "CYS": (3, 2), "JFK": (45, 8), "LAX": (75, 7), "ORD": (49, 13), "PVU": (None, 6)}
    means = {r.airport: r.avg_minutes for r in avg_taxi_as_coded(flight_view(edge_raw)).collect()}
    assert means["PVU"] is None and means["LAX"] == float(Fraction(75, 7))


def _sides(report, key):
    rows = sorted(report.collect(), key=lambda r: (r.side, r["rank"]))
    return ([r[key] for r in rows if r.side == "highest"], [r[key] for r in rows if r.side == "lowest"])


def test_reports_keep_tie_order(edge_raw):
    f = flight_view(edge_raw)
    assert _sides(on_schedule_report(f), "carrier") == (["HA", "UA", "AA"], ["ML", "ML (1)", "AA"])
    assert _sides(delay_report(f), "carrier") == (["ML", "ML (1)", "AA"], ["HA", "9E", "UA"])
    assert _sides(taxi_report(f), "airport") == (["JFK", "ORD", "LAX"], ["CYS", "BFF", "LAX"])
    assert _sides(taxi_report_as_coded(f), "airport") == (["LAX", "JFK", "ORD"], ["CYS", "BFF", "ORD"])
    assert [tuple(r) for r in top_cancellation_reason(f).collect()] == [("NAS", 2)]


def test_all_reports_equals_the_separate_reports(edge_raw):
    f = flight_view(edge_raw)
    got = {(r.report, r.side, r["rank"]): (r.key, r.value) for r in all_reports(f).collect()}
    want = {}
    for r in on_schedule_report(f).collect():
        want[("on_schedule", r.side, r["rank"])] = (r.carrier, r.probability)
    for r in taxi_report(f).collect():
        want[("taxi", r.side, r["rank"])] = (r.airport, r.avg_minutes)
    want[("cancellation", "highest", 1)] = ("NAS", 2.0)
    assert got == want


def test_doubling_rows_keeps_probabilities(edge_raw):
    f = flight_view(edge_raw)
    doubled = flight_view(edge_raw.unionAll(edge_raw))
    once = {r.carrier: r.probability for r in on_schedule_probability(f).collect()}
    twice = {r.carrier: r.probability for r in on_schedule_probability(doubled).collect()}
    assert once == twice


def test_headers_anywhere_are_dropped(spark, edge_raw):
    from tests.conftest import raw_rows
    header = raw_rows(spark, [{"year": "Year", "unique_carrier": "UniqueCarrier", "arr_delay": "ArrDelay",
                               "cancelled": "Cancelled", "cancellation_code": "CancellationCode"}])
    with_headers = header.unionAll(edge_raw).unionAll(header)
    assert flight_view(with_headers).count() == 19


def test_empty_input_gives_empty_reports(spark, edge_raw):
    f = flight_view(edge_raw.where("false"))
    assert all_reports(f).count() == 0
    assert on_schedule_report(f).count() == 0 and top_cancellation_reason(f).count() == 0


def test_all_reports_with_as_coded_variants(spark, edge_raw, data_dir):
    import os

    from tarmac.sources.archives import read_archive_rows
    for f in (flight_view(edge_raw),
              flight_view(read_archive_rows(spark, os.path.join(data_dir, "sf0.01", "ontime_rows.parquet")))):
        got = {(r.report, r.side, r["rank"]): (r.key, r.value) for r in all_reports(f, include_as_coded=True).collect()}
        want = {k: v for k, v in {(r.report, r.side, r["rank"]): (r.key, r.value)
                                  for r in all_reports(f).collect()}.items()}
        for r in delay_report(f).collect():
            want[("delay", r.side, r["rank"])] = (r.carrier, r.probability)
        for r in taxi_report_as_coded(f).collect():
            want[("taxi_as_coded", r.side, r["rank"])] = (r.airport, r.avg_minutes)
        assert got == want
