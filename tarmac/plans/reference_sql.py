"""Reference SQL (DuckDB dialect) stating what the batch and streaming jobs
return, over the raw tables registered as views under their own names.

The test suite runs these in DuckDB and compares them with the Spark jobs;
they restate the rules independently (integer rule, key cleaning, reasons,
ranking and tie order) rather than sharing code with the Spark side.
Approximate jobs and text rendering have no entry here; they are tested
against exact counts and a formatter instead.
"""

from __future__ import annotations


def _int(c: str) -> str:
    """Integer rule: optional sign and digits only, inside the 32-bit range."""
    return f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"


REASON_CASE = ("CASE cancellation_code WHEN 'A' THEN 'carrier' WHEN 'B' THEN 'weather' "
               "WHEN 'C' THEN 'NAS' WHEN 'D' THEN 'security' ELSE 'no reason given' END")


def _typed(source: str, extra: str = "") -> str:
    return f"""SELECT {extra}src_file,
         {_int('"year"')} AS flight_year,
         {_int('month')} AS month,
         {_int('day_of_week')} AS day_of_week,
         {_int('crs_dep_time')} AS crs_dep_time,
         NULLIF(unique_carrier, '') AS carrier,
         tail_num,
         NULLIF(origin, '') AS origin,
         NULLIF(dest, '') AS dest,
         {_int('arr_delay')} AS arr_delay,
         {_int('dep_delay')} AS dep_delay,
         {_int('taxi_in')} AS taxi_in,
         {_int('taxi_out')} AS taxi_out,
         coalesce(cancelled = '1', false) AS cancelled,
         CASE WHEN cancellation_code IS NULL THEN '' WHEN cancellation_code = 'NA' THEN NULL
              ELSE cancellation_code END AS cancellation_code
  FROM {source} WHERE "year" IS DISTINCT FROM 'Year'"""


FIELD_NAMES = [
    "year", "month", "day_of_month", "day_of_week", "dep_time", "crs_dep_time", "arr_time", "crs_arr_time",
    "unique_carrier", "flight_num", "tail_num", "actual_elapsed_time", "crs_elapsed_time", "air_time",
    "arr_delay", "dep_delay", "origin", "dest", "distance", "taxi_in", "taxi_out", "cancelled",
    "cancellation_code", "diverted", "carrier_delay", "weather_delay", "nas_delay", "security_delay",
    "late_aircraft_delay",
]

# Landed lines split into fields: CR and BOM removed, every field terminated
# by an appended comma, quoted fields unquoted.
_FIELD_LIST = ", ".join(f'f[{i + 1}] AS "{n}"' for i, n in enumerate(FIELD_NAMES))
PARSED_LINES_CTE = f"""clean_lines AS (
  SELECT line_id, file_name, line_no, received_at,
         regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{{FEFF}}', '') AS l
  FROM ontime_lines),
split_lines AS (
  SELECT line_id, file_name, line_no, received_at,
         list_transform(regexp_extract_all(l || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
                        lambda x: CASE WHEN length(x) >= 2 AND x LIKE '"%"' THEN replace(x[2:-2], '""', '"')
                                  ELSE x END) AS f
  FROM clean_lines),
parsed_lines AS (
  SELECT line_id, file_name, line_no, received_at, {_FIELD_LIST}
  FROM split_lines WHERE f[1] IS DISTINCT FROM 'Year')"""

FLIGHTS_CTE = f"WITH flights AS ({_typed('ontime_rows')})"
LINE_FLIGHTS_CTE = (f"WITH {PARSED_LINES_CTE},\n"
                    f"flights AS ({_typed('(SELECT file_name AS src_file, * FROM parsed_lines)', 'line_id, ')})")

_ON_SCHEDULE_COUNTS = ("count(*) FILTER (WHERE arr_delay <= 10) AS n_on_schedule, count(*) AS n_measured, "
                       "count(*) FILTER (WHERE arr_delay <= 10) / count(*) AS probability")
_DELAY_COUNTS = ("count(*) FILTER (WHERE arr_delay >= 10 OR dep_delay >= 10) AS n_delayed, count(*) AS n_flights, "
                 "count(*) FILTER (WHERE arr_delay >= 10 OR dep_delay >= 10) / count(*) AS probability")
_DOC_MOVES = ("SELECT flight_year, carrier, origin AS airport, taxi_out AS m FROM flights "
              "UNION ALL SELECT flight_year, carrier, dest, taxi_in FROM flights")
_TAXI_AGG = ("CAST(sum(m) AS BIGINT) AS total_minutes, count(*) AS n_measured, "
             "CAST(sum(m) AS BIGINT) / count(*) AS avg_minutes")


def _extremes(base: str, key: str, metric: str, k: int = 3, by: str | None = None, extra: str = "") -> str:
    part = f"PARTITION BY {by} " if by else ""
    sel_by = f"{by}, " if by else ""
    return f"""SELECT {sel_by}side, rank, {key}, {metric}{extra} FROM (
  SELECT 'highest' AS side,
         CAST(row_number() OVER ({part}ORDER BY {metric} DESC, {key} ASC) AS INTEGER) AS rank, *
  FROM ({base}) b WHERE {metric} IS NOT NULL
  UNION ALL BY NAME
  SELECT 'lowest' AS side,
         CAST(row_number() OVER ({part}ORDER BY {metric} ASC, {key} DESC) AS INTEGER) AS rank, *
  FROM ({base}) b WHERE {metric} IS NOT NULL) r
WHERE rank <= {k}"""


CARRIER_ON_SCHEDULE = (f"SELECT carrier, {_ON_SCHEDULE_COUNTS} FROM flights "
                       "WHERE carrier IS NOT NULL AND arr_delay IS NOT NULL GROUP BY carrier")
CARRIER_DELAY = f"SELECT carrier, {_DELAY_COUNTS} FROM flights WHERE carrier IS NOT NULL GROUP BY carrier"
AIRPORT_AVG_TAXI = (f"SELECT airport, {_TAXI_AGG} FROM ({_DOC_MOVES}) mv "
                    "WHERE airport IS NOT NULL AND m IS NOT NULL GROUP BY airport")
AIRPORT_AVG_TAXI_AS_CODED_BODY = """SELECT airport, CAST(sum(m) AS BIGINT) AS total_minutes, count(*) AS n_movements,
       CAST(sum(m) AS BIGINT) / count(*) AS avg_minutes
FROM (SELECT origin AS airport, taxi_in AS m FROM flights UNION ALL SELECT dest, taxi_out FROM flights) mv
WHERE airport IS NOT NULL GROUP BY airport"""
COUNTED = f"SELECT *, {REASON_CASE} AS reason FROM flights WHERE cancelled AND cancellation_code IS NOT NULL"
REASON_COUNTS = f"SELECT reason, count(*) AS n_cancelled FROM ({COUNTED}) c GROUP BY reason"
TOP_REASON = f"SELECT reason, n_cancelled FROM ({REASON_COUNTS}) rc ORDER BY n_cancelled DESC, reason ASC LIMIT 1"

ALL_REPORTS_BODY = f"""SELECT 'on_schedule' AS report, side, rank, carrier AS "key", probability AS value
FROM ({_extremes(CARRIER_ON_SCHEDULE, 'carrier', 'probability')}) a
UNION ALL
SELECT 'taxi', side, rank, airport, avg_minutes FROM ({_extremes(AIRPORT_AVG_TAXI, 'airport', 'avg_minutes')}) b
UNION ALL
SELECT 'cancellation', 'highest', 1, reason, CAST(n_cancelled AS DOUBLE) FROM ({TOP_REASON}) c"""

BY_YEAR_ON_SCHEDULE = (f"SELECT carrier, flight_year, {_ON_SCHEDULE_COUNTS} FROM flights "
                       "WHERE carrier IS NOT NULL AND flight_year IS NOT NULL AND arr_delay IS NOT NULL "
                       "GROUP BY carrier, flight_year")
BY_YEAR_TAXI = (f"SELECT airport, flight_year, {_TAXI_AGG} FROM ({_DOC_MOVES}) mv "
                "WHERE airport IS NOT NULL AND m IS NOT NULL AND flight_year IS NOT NULL GROUP BY airport, flight_year")
RAW_COLS = ", ".join(['src_file'] + [f'"{n}"' for n in FIELD_NAMES])
_SHORT = " OR ".join(f'"{n}" IS NULL' for n in FIELD_NAMES)


def _bad(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} <> 'NA' AND ({_int(c)}) IS NULL)"


_BAD_MEASURE = " OR ".join(_bad(c) for c in ["arr_delay", "dep_delay", "taxi_in", "taxi_out"])
_ARCHIVE_YEAR = f"CASE WHEN regexp_matches(src_file, '^[0-9]{{4}}') THEN TRY_CAST(src_file[1:4] AS INTEGER) END"

CLEAN_FLIGHTS = f"""{FLIGHTS_CTE}
SELECT src_file, flight_year, month, carrier, origin, dest, arr_delay, dep_delay, taxi_in, taxi_out,
       cancelled, cancellation_code FROM flights"""

PARSE_FLIGHT_LINES = f"""WITH {PARSED_LINES_CTE}
SELECT line_id, file_name, line_no, {', '.join(f'"{n}"' for n in FIELD_NAMES)} FROM parsed_lines"""

CARRIER_ON_SCHEDULE_PROBABILITY = f"{FLIGHTS_CTE}\n{CARRIER_ON_SCHEDULE}"
CARRIER_DELAY_PROBABILITY = f"{FLIGHTS_CTE}\n{CARRIER_DELAY}"
AIRPORT_AVG_TAXI_SQL = f"{FLIGHTS_CTE}\n{AIRPORT_AVG_TAXI}"
AIRPORT_AVG_TAXI_AS_CODED = f"{FLIGHTS_CTE}\n{AIRPORT_AVG_TAXI_AS_CODED_BODY}"
CANCELLATION_REASON_COUNTS = f"{FLIGHTS_CTE}\n{REASON_COUNTS}"

AIRPORT_MOVEMENTS = f"""{FLIGHTS_CTE}
SELECT flight_year, carrier, 'origin' AS role, origin AS airport, taxi_out AS taxi_minutes FROM flights
UNION ALL SELECT flight_year, carrier, 'dest', dest, taxi_in FROM flights"""

FLIGHT_PUNCTUALITY_FLAGS = f"""{FLIGHTS_CTE}
SELECT flight_year, carrier, arr_delay, dep_delay, arr_delay <= 10 AS on_schedule,
       coalesce(arr_delay >= 10, false) OR coalesce(dep_delay >= 10, false) AS delayed FROM flights"""

LABEL_CANCELLATIONS = f"""{FLIGHTS_CTE}
SELECT flight_year, carrier, origin, cancellation_code, reason FROM ({COUNTED}) c"""

ON_SCHEDULE_REPORT = f"{FLIGHTS_CTE}\n{_extremes(CARRIER_ON_SCHEDULE, 'carrier', 'probability')}"
DELAY_REPORT = f"{FLIGHTS_CTE}\n{_extremes(CARRIER_DELAY, 'carrier', 'probability')}"
TAXI_REPORT = f"{FLIGHTS_CTE}\n{_extremes(AIRPORT_AVG_TAXI, 'airport', 'avg_minutes')}"
TAXI_REPORT_AS_CODED = f"{FLIGHTS_CTE}\n{_extremes(AIRPORT_AVG_TAXI_AS_CODED_BODY, 'airport', 'avg_minutes')}"
TOP_CANCELLATION_REASON = f"{FLIGHTS_CTE}\n{TOP_REASON}"
ALL_REPORTS = f"{FLIGHTS_CTE}\n{ALL_REPORTS_BODY}"
YEARLY_REPORTS = ALL_REPORTS.replace(
    "FROM ontime_rows WHERE", "FROM ontime_rows WHERE src_file IN ('1996.csv.bz2', '1997.csv.bz2', '1998.csv.bz2') AND")
LINES_ALL_REPORTS = f"{LINE_FLIGHTS_CTE}\n{ALL_REPORTS_BODY}"

EMPTY_REPORT_NOTICES = f"""{FLIGHTS_CTE},
present AS (SELECT DISTINCT report FROM ({ALL_REPORTS_BODY}) r),
notices(report, message) AS (VALUES
  ('on_schedule', 'There is no value that can be used, so no output.'),
  ('taxi', 'There is no value can be used, so no output.'),
  ('cancellation', 'The most common reason for flight cancellations does not exist.'))
SELECT report, message FROM notices WHERE report NOT IN (SELECT report FROM present)"""

ON_SCHEDULE_REPORT_NAMED = f"""{FLIGHTS_CTE}
SELECT r.*, c.description FROM ({_extremes(CARRIER_ON_SCHEDULE, 'carrier', 'probability')}) r
LEFT JOIN carrier_codes c ON c.code = r.carrier"""

TAXI_REPORT_NAMED = f"""{FLIGHTS_CTE}
SELECT r.*, a.airport AS airport_name, a.city FROM ({_extremes(AIRPORT_AVG_TAXI, 'airport', 'avg_minutes')}) r
LEFT JOIN airport_codes a ON a.iata = r.airport"""

ON_SCHEDULE_REPORT_MIN_FLIGHTS = f"""{FLIGHTS_CTE}
{_extremes(CARRIER_ON_SCHEDULE + ' HAVING count(*) >= 1000', 'carrier', 'probability', extra=', n_measured')}"""

TAXI_PAIRING_GAP = f"""{FLIGHTS_CTE}
SELECT airport, documented, as_coded, as_coded - documented AS diff FROM (
  SELECT airport, CAST(sum(doc) AS BIGINT) / count(doc) AS documented,
         CAST(sum(coded) AS BIGINT) / count(*) AS as_coded
  FROM (SELECT origin AS airport, taxi_out AS doc, taxi_in AS coded FROM flights
        UNION ALL SELECT dest, taxi_in, taxi_out FROM flights) mv
  WHERE airport IS NOT NULL GROUP BY airport) g"""

PUNCTUALITY_DEFINITION_GAP = f"""{FLIGHTS_CTE}
SELECT carrier, p_on_schedule, p_delayed, p_on_schedule + p_delayed - 1 AS gap FROM (
  SELECT carrier,
         CASE WHEN count(arr_delay) > 0 THEN count(*) FILTER (WHERE arr_delay <= 10) / count(arr_delay) END
           AS p_on_schedule,
         count(*) FILTER (WHERE arr_delay >= 10 OR dep_delay >= 10) / count(*) AS p_delayed
  FROM flights WHERE carrier IS NOT NULL GROUP BY carrier) g"""

FLIGHT_ROW_QUALITY = f"""SELECT src_file, count(*) AS n_rows,
       count(*) FILTER (WHERE "year" = 'Year') AS n_header,
       count(*) FILTER (WHERE "year" <> 'Year' AND ({_SHORT})) AS n_short,
       count(*) FILTER (WHERE "year" <> 'Year' AND ({_BAD_MEASURE})) AS n_bad_measure,
       count(*) FILTER (WHERE "year" <> 'Year') - (SELECT count(*) FROM (
           SELECT DISTINCT {RAW_COLS} FROM ontime_rows i WHERE i.src_file = o.src_file AND "year" <> 'Year') d)
         AS n_repeated,
       count(*) FILTER (WHERE "year" <> 'Year' AND {_int('"year"')} IS NOT NULL
                        AND {_int('"year"')} IS DISTINCT FROM {_ARCHIVE_YEAR}
                        AND {_ARCHIVE_YEAR} IS NOT NULL) AS n_late
FROM ontime_rows o GROUP BY src_file"""

QUARANTINE_BAD_ROWS = f"""SELECT src_file, "year", month, day_of_month, unique_carrier, flight_num, origin, dest, reason
FROM (SELECT *, CASE WHEN {_SHORT} THEN 'short'
                     WHEN unique_carrier = '' THEN 'no_carrier'
                     WHEN {_BAD_MEASURE} THEN 'bad_measure'
                     WHEN cancelled NOT IN ('0', '1') THEN 'bad_flag' END AS reason
      FROM ontime_rows WHERE "year" <> 'Year') r
WHERE reason IS NOT NULL"""

DUPLICATE_FLIGHT_ROWS = f"""SELECT {RAW_COLS}, count(*) AS copies FROM ontime_rows WHERE "year" <> 'Year'
GROUP BY ALL HAVING count(*) >= 2"""

LATE_ARCHIVE_ROWS = f"""{FLIGHTS_CTE}
SELECT src_file, flight_year, count(*) AS n_rows FROM flights
WHERE flight_year IS NOT NULL AND flight_year <> {_ARCHIVE_YEAR} GROUP BY src_file, flight_year"""

UNKNOWN_CARRIER_CODES = f"""{FLIGHTS_CTE}
SELECT carrier, count(*) AS n_flights FROM flights
WHERE carrier IS NOT NULL AND carrier NOT IN (SELECT code FROM carrier_codes) GROUP BY carrier"""

UNKNOWN_AIRPORT_CODES = f"""{FLIGHTS_CTE}
SELECT airport, count(*) AS n_movements FROM ({_DOC_MOVES}) mv
WHERE airport IS NOT NULL AND airport NOT IN (SELECT iata FROM airport_codes) GROUP BY airport"""

DAY_OF_WEEK_ON_SCHEDULE = f"""{FLIGHTS_CTE}
SELECT carrier, day_of_week, {_ON_SCHEDULE_COUNTS} FROM flights
WHERE carrier IS NOT NULL AND day_of_week BETWEEN 1 AND 7 AND arr_delay IS NOT NULL GROUP BY carrier, day_of_week"""

DEPARTURE_HOUR_ON_SCHEDULE = f"""{FLIGHTS_CTE}
SELECT hour, {_ON_SCHEDULE_COUNTS} FROM (SELECT CAST(floor(crs_dep_time / 100) AS INTEGER) AS hour, * FROM flights) f
WHERE hour BETWEEN 0 AND 23 AND arr_delay IS NOT NULL GROUP BY hour"""

CANCELLATION_REASON_MONTHLY_PIVOT = f"""{FLIGHTS_CTE}
SELECT flight_year, month,
       count(*) FILTER (WHERE reason = 'carrier') AS carrier,
       count(*) FILTER (WHERE reason = 'weather') AS weather,
       count(*) FILTER (WHERE reason = 'NAS') AS nas,
       count(*) FILTER (WHERE reason = 'security') AS security,
       count(*) FILTER (WHERE reason = 'no reason given') AS no_reason_given
FROM ({COUNTED}) c WHERE flight_year IS NOT NULL AND month IS NOT NULL GROUP BY flight_year, month"""

FLIGHTS_PER_YEAR = f"""{FLIGHTS_CTE}
SELECT flight_year, count(*) AS n_flights, count(*) FILTER (WHERE cancelled) AS n_cancelled,
       count(arr_delay) AS n_measured, count(DISTINCT carrier) AS n_carriers
FROM flights WHERE flight_year IS NOT NULL GROUP BY flight_year"""

CARRIER_AIRPORT_TAXI = f"""{FLIGHTS_CTE}
SELECT carrier, airport, {_TAXI_AGG} FROM ({_DOC_MOVES}) mv
WHERE carrier IS NOT NULL AND airport IS NOT NULL AND m IS NOT NULL GROUP BY carrier, airport"""

ON_SCHEDULE_BY_YEAR = f"{FLIGHTS_CTE}\n{BY_YEAR_ON_SCHEDULE}"

ON_SCHEDULE_BY_MONTH = f"""{FLIGHTS_CTE}
SELECT carrier, flight_year, month, {_ON_SCHEDULE_COUNTS} FROM flights
WHERE carrier IS NOT NULL AND flight_year IS NOT NULL AND month IS NOT NULL AND arr_delay IS NOT NULL
GROUP BY carrier, flight_year, month"""

DELAY_PROBABILITY_BY_YEAR = f"""{FLIGHTS_CTE}
SELECT carrier, flight_year, {_DELAY_COUNTS} FROM flights
WHERE carrier IS NOT NULL AND flight_year IS NOT NULL GROUP BY carrier, flight_year"""

AIRPORT_AVG_TAXI_BY_YEAR = f"{FLIGHTS_CTE}\n{BY_YEAR_TAXI}"

CANCELLATION_REASONS_BY_YEAR = f"""{FLIGHTS_CTE}
SELECT flight_year, reason, count(*) AS n_cancelled FROM ({COUNTED}) c
WHERE flight_year IS NOT NULL GROUP BY flight_year, reason"""

TOP_CANCELLATION_REASON_BY_YEAR = f"""{FLIGHTS_CTE}
SELECT flight_year, reason, n_cancelled FROM (
  SELECT *, row_number() OVER (PARTITION BY flight_year ORDER BY n_cancelled DESC, reason ASC) AS r
  FROM (SELECT flight_year, reason, count(*) AS n_cancelled FROM ({COUNTED}) c
        WHERE flight_year IS NOT NULL GROUP BY flight_year, reason) g) x WHERE r = 1"""

CANCELLATION_REASONS_BY_CARRIER = f"""{FLIGHTS_CTE}
SELECT carrier, reason, count(*) AS n_cancelled FROM ({COUNTED}) c
WHERE carrier IS NOT NULL GROUP BY carrier, reason"""

CANCELLATION_RATE_BY_CARRIER = f"""{FLIGHTS_CTE}
SELECT carrier, count(*) FILTER (WHERE cancelled) AS n_cancelled, count(*) AS n_flights,
       count(*) FILTER (WHERE cancelled) / count(*) AS rate
FROM flights WHERE carrier IS NOT NULL GROUP BY carrier"""

AIRPORT_CANCELLATIONS = f"""{FLIGHTS_CTE}
SELECT origin AS airport, reason, count(*) AS n_cancelled FROM ({COUNTED}) c
WHERE origin IS NOT NULL GROUP BY origin, reason"""

ROUTE_ON_SCHEDULE = f"""{FLIGHTS_CTE}
SELECT carrier, origin, dest, {_ON_SCHEDULE_COUNTS} FROM flights
WHERE carrier IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL AND arr_delay IS NOT NULL
GROUP BY carrier, origin, dest"""

AIRPORT_TAXI_IN_OUT = f"""{FLIGHTS_CTE}
SELECT airport, count(m_out) AS n_out, CAST(sum(m_out) AS BIGINT) / NULLIF(count(m_out), 0) AS avg_taxi_out,
       count(m_in) AS n_in, CAST(sum(m_in) AS BIGINT) / NULLIF(count(m_in), 0) AS avg_taxi_in
FROM (SELECT origin AS airport, taxi_out AS m_out, NULL::INTEGER AS m_in FROM flights
      UNION ALL SELECT dest, NULL, taxi_in FROM flights) mv
WHERE airport IS NOT NULL GROUP BY airport"""

AIRPORT_TRAFFIC_EXTREMES = f"""{FLIGHTS_CTE}
{_extremes("SELECT airport, count(*) AS n_movements FROM (" + _DOC_MOVES + ") mv WHERE airport IS NOT NULL GROUP BY airport",
           'airport', 'n_movements', k=5)}"""

CARRIER_EXTREMES_BY_YEAR = f"""{FLIGHTS_CTE}
{_extremes(BY_YEAR_ON_SCHEDULE, 'carrier', 'probability', by='flight_year')}"""

AIRPORT_EXTREMES_BY_YEAR = f"""{FLIGHTS_CTE}
{_extremes(BY_YEAR_TAXI, 'airport', 'avg_minutes', by='flight_year')}"""

CARRIER_RANK_CHANGE_BY_YEAR = f"""{FLIGHTS_CTE},
ranked AS (SELECT carrier, flight_year, probability,
                  CAST(row_number() OVER (PARTITION BY flight_year ORDER BY probability DESC, carrier ASC)
                       AS INTEGER) AS rank
           FROM ({BY_YEAR_ON_SCHEDULE}) g)
SELECT a.carrier, a.flight_year, a.probability, a.rank, p.rank AS prev_rank, p.rank - a.rank AS change
FROM ranked a LEFT JOIN ranked p ON p.carrier = a.carrier AND p.flight_year = a.flight_year - 1"""

CUMULATIVE_ON_SCHEDULE_BY_YEAR = f"""{FLIGHTS_CTE},
years AS (SELECT DISTINCT flight_year AS through_year FROM flights WHERE flight_year IS NOT NULL)
SELECT y.through_year, f.carrier,
       count(*) FILTER (WHERE f.arr_delay <= 10) AS n_on_schedule, count(*) AS n_measured,
       count(*) FILTER (WHERE f.arr_delay <= 10) / count(*) AS probability
FROM years y JOIN flights f ON f.flight_year <= y.through_year
WHERE f.carrier IS NOT NULL AND f.arr_delay IS NOT NULL
GROUP BY y.through_year, f.carrier"""

ON_SCHEDULE_THRESHOLD_CURVE = f"""{FLIGHTS_CTE}
SELECT carrier, t AS threshold, count(*) FILTER (WHERE arr_delay <= t) AS n_within, count(*) AS n_measured,
       count(*) FILTER (WHERE arr_delay <= t) / count(*) AS share
FROM flights, (SELECT unnest(range(0, 61, 5)) AS t) th
WHERE carrier IS NOT NULL AND arr_delay IS NOT NULL GROUP BY carrier, t"""

STREAM_INGEST_LINES = f"""{LINE_FLIGHTS_CTE}
SELECT line_id, src_file AS file_name, flight_year, month, carrier, origin, dest, arr_delay, dep_delay,
       taxi_in, taxi_out, cancelled, cancellation_code FROM flights"""

STREAM_ON_SCHEDULE = f"{LINE_FLIGHTS_CTE}\n{CARRIER_ON_SCHEDULE}"
STREAM_TAXI_AVERAGES = f"{LINE_FLIGHTS_CTE}\n{AIRPORT_AVG_TAXI}"
STREAM_CANCELLATION_REASONS = f"{LINE_FLIGHTS_CTE}\n{REASON_COUNTS}"
STREAM_EXTREMES_REPORT = f"{LINE_FLIGHTS_CTE}\n{_extremes(CARRIER_ON_SCHEDULE, 'carrier', 'probability')}"

STREAM_LATE_LINES = f"""WITH {PARSED_LINES_CTE},
dated AS (
  SELECT line_id, file_name, received_at,
         TRY_CAST(CASE WHEN y BETWEEN 1 AND 9999 AND m IS NOT NULL AND d IS NOT NULL
                       THEN lpad(CAST(y AS VARCHAR), 4, '0') || '-' || lpad(CAST(m AS VARCHAR), 2, '0') || '-'
                            || lpad(CAST(d AS VARCHAR), 2, '0') END AS DATE) AS flight_date
  FROM (SELECT *, {_int('"year"')} AS y, {_int('month')} AS m, {_int('day_of_month')} AS d FROM parsed_lines) p)
SELECT line_id, file_name, flight_date, received_at,
       CAST(floor(epoch(received_at - CAST(flight_date AS TIMESTAMP)) / 86400) AS INTEGER) AS days_late
FROM dated WHERE flight_date IS NOT NULL
  AND floor(epoch(received_at - CAST(flight_date AS TIMESTAMP)) / 86400) > 31"""

STREAM_FILE_ARRIVALS = """SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (WHERE starts_with(t, 'Year,') OR t = 'Year') AS n_header,
       count(*) - count(*) FILTER (WHERE starts_with(t, 'Year,') OR t = 'Year') AS n_data,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM (SELECT *, regexp_replace(line, '^\\x{FEFF}', '') AS t FROM ontime_lines) l GROUP BY file_name"""

TAXI_REPORT_MIN_MOVEMENTS = f"""{FLIGHTS_CTE}
{_extremes(AIRPORT_AVG_TAXI + ' HAVING count(*) >= 1000', 'airport', 'avg_minutes', extra=', n_measured')}"""

CANCELLATION_REASON_SHARES = f"""{FLIGHTS_CTE}
SELECT reason, n_cancelled, n_cancelled / sum(n_cancelled) OVER () AS share FROM ({REASON_COUNTS}) rc"""

ARCHIVE_ON_SCHEDULE_DRIFT = f"""{FLIGHTS_CTE},
per_archive AS (SELECT src_file, carrier, {_ON_SCHEDULE_COUNTS} FROM flights
                WHERE carrier IS NOT NULL AND arr_delay IS NOT NULL GROUP BY src_file, carrier),
overall AS (SELECT carrier, sum(n_on_schedule) / sum(n_measured) AS overall_probability
            FROM per_archive GROUP BY carrier)
SELECT p.src_file, p.carrier, p.n_on_schedule, p.n_measured, p.probability, o.overall_probability,
       p.probability - o.overall_probability AS drift
FROM per_archive p JOIN overall o ON o.carrier = p.carrier"""


# ---- flights followed from one to the next, and the network ---------------

def _date(y: str, m: str, d: str) -> str:
    """The calendar date of three integers, or NULL."""
    return (f"CASE WHEN {y} BETWEEN 1 AND 9999 AND {m} BETWEEN 1 AND 12 AND {d} BETWEEN 1 AND 31 THEN "
            f"TRY_CAST(lpad(CAST({y} AS VARCHAR), 4, '0') || '-' || lpad(CAST({m} AS VARCHAR), 2, '0') || '-' "
            f"|| lpad(CAST({d} AS VARCHAR), 2, '0') AS DATE) END")


def _minute(c: str) -> str:
    """Minutes after midnight of an hhmm integer, or NULL."""
    return f"CASE WHEN {c} BETWEEN 0 AND 2359 AND {c} % 100 < 60 THEN {c} // 100 * 60 + {c} % 100 END"


FULL_CTE = f"""WITH typed AS (
  SELECT *, {_int('"year"')} AS y, {_int('month')} AS m, {_int('day_of_month')} AS d, {_int('crs_dep_time')} AS crs_dep,
         {_int('crs_arr_time')} AS crs_arr, {_int('arr_delay')} AS arr, {_int('dep_delay')} AS dep, {_int('taxi_out')} AS taxi,
         coalesce(cancelled = '1', false) AS gone
  FROM ontime_rows WHERE "year" IS DISTINCT FROM 'Year'),
full_flights AS (
  SELECT *, {_date('y', 'm', 'd')} AS flight_date, {_minute('crs_dep')} AS dep_minute, {_minute('crs_arr')} AS arr_minute FROM typed)"""

MERGE_LANDED_FLIGHTS = f"""WITH {PARSED_LINES_CTE},
records AS (
  SELECT NULL AS line_id, CAST(NULL AS TIMESTAMP) AS received_at, * EXCLUDE (src_file) FROM ontime_rows
  WHERE "year" IS DISTINCT FROM 'Year'
  UNION ALL BY NAME SELECT * EXCLUDE (file_name, line_no) FROM parsed_lines),
keyed AS (
  SELECT *, CASE WHEN "year" <> '' AND month <> '' AND day_of_month <> '' AND unique_carrier <> '' AND flight_num <> ''
                      AND origin <> '' THEN ROW("year", month, day_of_month, unique_carrier, flight_num, origin) END AS flight
  FROM records),
newest AS (
  SELECT flight, max(ROW(received_at, line_id)) AS best FROM keyed WHERE flight IS NOT NULL AND line_id IS NOT NULL GROUP BY flight)
SELECT line_id, received_at, {_int('"year"')} AS flight_year, {_int('month')} AS month, {_int('day_of_month')} AS day_of_month,
       NULLIF(unique_carrier, '') AS carrier, flight_num, NULLIF(origin, '') AS origin, NULLIF(dest, '') AS dest,
       {_int('arr_delay')} AS arr_delay, {_int('dep_delay')} AS dep_delay, {_int('taxi_in')} AS taxi_in, {_int('taxi_out')} AS taxi_out,
       coalesce(cancelled = '1', false) AS cancelled,
       CASE WHEN cancellation_code IS NULL THEN '' WHEN cancellation_code = 'NA' THEN NULL ELSE cancellation_code END AS cancellation_code
FROM keyed LEFT JOIN newest USING (flight) WHERE best IS NULL OR (line_id IS NOT NULL AND best = ROW(received_at, line_id))"""

AIRCRAFT_ROTATIONS = f"""{FULL_CTE},
flown AS (
  SELECT DISTINCT tail_num, flight_date, crs_dep AS crs_dep_time, NULLIF(unique_carrier, '') AS carrier, NULLIF(flight_num, '') AS flight_num,
         NULLIF(origin, '') AS origin, NULLIF(dest, '') AS dest, dep AS dep_delay, arr AS arr_delay
  FROM full_flights WHERE NOT gone AND tail_num NOT IN ('', 'NA', '0') AND flight_date IS NOT NULL AND crs_dep IS NOT NULL),
followed AS (
  SELECT *, lag(dest) OVER w AS prev_dest, lag(arr_delay) OVER w AS prev_arr_delay FROM flown
  WINDOW w AS (PARTITION BY tail_num ORDER BY flight_date, crs_dep_time, carrier NULLS FIRST, flight_num NULLS FIRST,
               origin NULLS FIRST, dest NULLS FIRST, dep_delay NULLS FIRST, arr_delay NULLS FIRST))
SELECT *, origin = prev_dest AS connects FROM followed"""

MISSED_CONNECTIONS = f"""{FULL_CTE},
timed AS (
  SELECT unique_carrier AS carrier, origin, dest, arr, dep, flight_date - DATE '1970-01-01' AS day, dep_minute, arr_minute
  FROM full_flights WHERE unique_carrier <> '' AND origin <> '' AND dest <> '' AND flight_date IS NOT NULL
    AND dep_minute IS NOT NULL AND arr_minute IS NOT NULL),
placed AS (
  SELECT *, day * 1440 + dep_minute AS leaves, (day + CAST(arr_minute < dep_minute AS INTEGER)) * 1440 + arr_minute AS arrives FROM timed)
SELECT a.carrier, a.dest AS airport, count(*) AS n_connections,
       count(*) FILTER (b.leaves + b.dep < a.arrives + a.arr) AS n_missed, n_missed / n_connections AS probability
FROM placed a JOIN placed b ON a.carrier = b.carrier AND a.dest = b.origin AND b.leaves BETWEEN a.arrives + 30 AND a.arrives + 120
WHERE a.arr IS NOT NULL AND b.dep IS NOT NULL GROUP BY ALL"""

DELAY_MINUTES_BY_CAUSE = f"""WITH causes AS (
  SELECT unique_carrier AS carrier, unnest(['carrier', 'weather', 'NAS', 'security', 'late aircraft']) AS cause,
         unnest([{', '.join(_int(c) for c in ('carrier_delay', 'weather_delay', 'nas_delay', 'security_delay', 'late_aircraft_delay'))}]) AS minutes
  FROM ontime_rows WHERE "year" IS DISTINCT FROM 'Year' AND unique_carrier <> '')
SELECT carrier, cause, count(*) AS n_flights, CAST(sum(minutes) AS BIGINT) AS total_minutes,
       sum(minutes) / sum(sum(minutes)) OVER (PARTITION BY carrier) AS share
FROM causes WHERE minutes > 0 GROUP BY carrier, cause"""

ROUTE_ADJUSTED_PUNCTUALITY = f"""{FULL_CTE},
measured AS (
  SELECT unique_carrier AS carrier, CAST(arr <= 10 AS INTEGER) AS on_time,
         avg(CAST(arr <= 10 AS INTEGER)) OVER (PARTITION BY origin, dest) AS usual
  FROM full_flights WHERE arr IS NOT NULL AND unique_carrier <> '' AND origin <> '' AND dest <> '')
SELECT carrier, count(*) AS n_measured, avg(on_time) AS probability, avg(usual) AS expected FROM measured GROUP BY carrier"""

SCHEDULE_PADDING = f"""{FULL_CTE},
timed AS (
  SELECT unique_carrier AS carrier, y AS flight_year, arr, {_int('crs_elapsed_time')} AS planned, {_int('actual_elapsed_time')} AS took, origin, dest
  FROM full_flights),
measured AS (
  SELECT *, median(took) OVER (PARTITION BY origin, dest) AS usual FROM timed
  WHERE flight_year IS NOT NULL AND arr IS NOT NULL AND planned IS NOT NULL AND took IS NOT NULL AND carrier <> '' AND origin <> '' AND dest <> '')
SELECT carrier, flight_year, count(*) AS n_measured, avg(CAST(arr <= 10 AS INTEGER)) AS probability, avg(planned - usual) AS avg_padding
FROM measured GROUP BY carrier, flight_year"""

AIRPORT_DISRUPTION_DAYS = f"""{FULL_CTE},
daily AS (
  SELECT origin AS airport, flight_date, count(*) AS n_departures, count(*) FILTER (gone OR dep >= 10) AS n_disrupted
  FROM full_flights WHERE origin <> '' AND flight_date IS NOT NULL AND (gone OR dep IS NOT NULL) GROUP BY ALL)
SELECT *, n_disrupted / n_departures AS share, sum(n_disrupted) OVER w / sum(n_departures) OVER w AS usual_share
FROM daily WINDOW w AS (PARTITION BY airport ORDER BY flight_date - DATE '1970-01-01' RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING)"""

FEWEST_LEGS = f"""WITH RECURSIVE legs AS (
  SELECT DISTINCT {_int('"year"')} AS flight_year, origin, dest FROM ontime_rows
  WHERE "year" IS DISTINCT FROM 'Year' AND cancelled IS DISTINCT FROM '1' AND {_int('"year"')} IS NOT NULL
    AND origin <> '' AND dest <> '' AND origin <> dest),
chains USING KEY (flight_year, origin, dest) AS (
  SELECT flight_year, origin, dest, 1 AS legs FROM legs
  UNION
  SELECT c.flight_year, c.origin, l.dest, min(c.legs) + 1 FROM chains c JOIN legs l ON l.flight_year = c.flight_year AND l.origin = c.dest
  LEFT JOIN recurring.chains r ON r.flight_year = c.flight_year AND r.origin = c.origin AND r.dest = l.dest
  WHERE c.origin <> l.dest AND r.legs IS NULL GROUP BY ALL)
SELECT * FROM chains"""

ALTERNATIVE_AIRPORTS = f"""{FULL_CTE},
routes AS (
  SELECT y AS flight_year, origin, dest, count(*) FILTER (gone) AS n_cancelled, count(*) FILTER (NOT gone) AS n_flown
  FROM full_flights WHERE y IS NOT NULL AND origin <> '' AND dest <> '' GROUP BY ALL),
places AS (SELECT iata, radians(lat) AS lat, radians(lon) AS lon FROM airport_codes WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
near AS (
  SELECT a.iata AS origin, b.iata AS alternative,
         2 * 6371 * asin(least(1, sqrt(sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) AS distance_km
  FROM places a JOIN places b ON a.iata <> b.iata)
SELECT r.flight_year, r.origin, r.dest, alternative, distance_km, r.n_cancelled, f.n_flown
FROM routes r JOIN near USING (origin)
JOIN routes f ON f.flight_year = r.flight_year AND f.origin = alternative AND f.dest = r.dest
WHERE r.n_cancelled > 0 AND f.n_flown > 0 AND distance_km <= 100 AND alternative <> r.dest"""

TAXI_QUEUE_EFFECT = f"""{FULL_CTE},
out AS (
  SELECT row_number() OVER () AS id, origin AS airport, taxi, (flight_date - DATE '1970-01-01') * 1440 + dep_minute + dep AS at
  FROM full_flights WHERE NOT gone AND origin <> '' AND flight_date IS NOT NULL AND dep_minute IS NOT NULL AND dep IS NOT NULL AND taxi >= 0),
queued AS (
  SELECT a.id, any_value(a.airport) AS airport, any_value(a.taxi) AS taxi, count(b.id) AS n_ahead
  FROM out a LEFT JOIN out b ON a.airport = b.airport AND b.at < a.at AND b.at + CAST(b.taxi AS BIGINT) > a.at GROUP BY a.id)
SELECT airport, n_ahead, count(*) AS n_flights, avg(taxi) AS avg_taxi_out FROM queued GROUP BY airport, n_ahead"""

LINE_COUNTS = f"""SELECT NULLIF(unique_carrier, '') AS carrier, {_int('"year"')} AS y, {_int('month')} AS m, {_int('arr_delay')} AS arr, received_at
  FROM parsed_lines"""

MONTHLY_PUNCTUALITY_ISSUES = f"""WITH {PARSED_LINES_CTE},
landed AS (
  SELECT carrier, make_date(y, m, 1) AS flight_month, CAST(date_trunc('month', received_at) AS DATE) AS issue_month,
         count(*) FILTER (arr <= 10) AS n_on, count(*) AS n
  FROM ({LINE_COUNTS}) WHERE carrier IS NOT NULL AND arr IS NOT NULL AND y BETWEEN 1 AND 9999 AND m BETWEEN 1 AND 12 GROUP BY ALL),
issues AS (
  SELECT carrier, flight_month, issue_month, CAST(sum(n_on) OVER w AS BIGINT) AS n_on_schedule, CAST(sum(n) OVER w AS BIGINT) AS n_measured
  FROM landed WINDOW w AS (PARTITION BY carrier, flight_month ORDER BY issue_month))
SELECT *, n_on_schedule / n_measured AS probability,
       lag(n_on_schedule / n_measured) OVER (PARTITION BY carrier, flight_month ORDER BY issue_month) AS previous_probability
FROM issues"""

STREAM_DAILY_ON_SCHEDULE = f"""WITH {PARSED_LINES_CTE}
SELECT carrier, CAST(received_at AS DATE) AS landing_day, count(*) FILTER (arr <= 10) AS n_on_schedule, count(*) AS n_measured,
       n_on_schedule / n_measured AS probability
FROM ({LINE_COUNTS}) WHERE carrier IS NOT NULL AND arr IS NOT NULL
  AND CAST(received_at AS DATE) + 33 <= (SELECT max(received_at) FROM ontime_lines)
GROUP BY carrier, landing_day"""
