"""Line splitting against Python's csv module (a brute-force parser)."""

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st

from tarmac.functions.csvline import RAW_FIELDS, clean_line, fields_from_array, split_csv_line
from tarmac.sources.lines import parse_flight_lines


def _split(spark, lines):
    df = spark.createDataFrame([(i, ln) for i, ln in enumerate(lines)], "i INT, line STRING")
    rows = df.orderBy("i").select(split_csv_line(clean_line("line")).alias("a")).collect()
    return [r.a for r in rows]


def _python(line):
    if line.endswith("\r"):
        line = line[:-1]
    if line.startswith("\ufeff"):
        line = line[1:]
    return next(csv.reader([line]))


def test_quoted_fields_and_empty_fields(spark):
    lines = ['a,"b,c","d""e",,""', "1,2", ",x,", '"only"', "x, y ,z ", "a,b\r", "\ufeffYear,Month"]
    assert _split(spark, lines) == [_python(ln) for ln in lines]


def test_absent_fields_are_null_and_extra_fields_ignored(spark):
    long_line = ",".join(str(i) for i in range(35))
    df = spark.createDataFrame([("1987,10",), (long_line,)], "line STRING")
    rows = df.select(*fields_from_array(split_csv_line("line"))).collect()
    assert rows[0]["year"] == "1987" and rows[0]["month"] == "10" and rows[0]["day_of_month"] is None
    assert [rows[1][f] for f in RAW_FIELDS] == [str(i) for i in range(29)]


def test_parse_drops_headers_keeps_resent_lines(spark):
    header = "\ufeff" + ",".join(["Year", "Month"])
    data = "2001,5,1,2,NA,NA,NA,NA,QK,1,N1,1,1,1,5,5,AAA,BBB,100,1,2,0,,0,NA,NA,NA,NA,NA"
    lines = spark.createDataFrame(
        [(1, "f.csv", 1, header, None), (2, "f.csv", 2, data + "\r", None), (3, "f.csv", 3, data, None)],
        "line_id BIGINT, file_name STRING, line_no BIGINT, line STRING, received_at TIMESTAMP_NTZ")
    out = parse_flight_lines(lines).orderBy("line_id").collect()
    assert [r.line_id for r in out] == [2, 3]
    assert out[0].late_aircraft_delay == "NA" and out[0].cancellation_code == ""


field_text = st.text(alphabet=st.sampled_from(list('ab ,"NA1-') + ["é"]), max_size=6)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.lists(field_text, min_size=1, max_size=8), min_size=1, max_size=20))
def test_round_trip_of_written_csv(spark, records):
    lines = []
    for rec in records:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(rec)
        lines.append(buf.getvalue())
    got = _split(spark, lines)
    expected = [_python(ln) for ln in lines]
    assert got == expected
