"""Plain SQL statements of what the report jobs return, for cross-checking.

Each constant is standard SQL (DuckDB dialect) over the stored tables
registered as views under their own names. Tests run them in DuckDB and
compare the rows with the Spark jobs in :mod:`shiftwise.plans.reports`.
"""

from shiftwise.operators.generate import FIRST_NAMES, LAST_NAMES

ENRICHED_CALLOUTS = """
SELECT c.Date, c.Shift, c.Unit, c.Number_Needed, c.Reason, c.Facility,
       f.Long AS Facility_Name, c.Filled, m.Description AS unit_description
FROM callouts c
JOIN facilities f ON c.Facility = f.Short
JOIN med_units m ON c.Unit = m.Short
"""

ENRICHED_CALLOUTS_WIDE = """
SELECT c.*, f.Short AS fShort, f.Long AS fLong, f.Description AS fDescription,
       m.Short AS mShort, m.Description AS mDescription
FROM callouts c
JOIN facilities f ON c.Facility = f.Short
JOIN med_units m ON c.Unit = m.Short
"""

UNFILLED_CALLOUTS = f"SELECT * FROM ({ENRICHED_CALLOUTS}) WHERE Filled = false"

UNFILLED_SUMMARY = f"""
SELECT CAST(dayofweek(Date) + 1 AS INTEGER) AS DOW, Date, Shift, Unit, Number_Needed, Reason, Facility
FROM ({UNFILLED_CALLOUTS})
"""

UNFILLED_SUMMARY_ALIGNED = f"""
SELECT CAST((day(Date) - 1) % 7 + 1 AS INTEGER) AS DOW, Date, Shift, Unit, Number_Needed, Reason, Facility
FROM ({UNFILLED_CALLOUTS})
"""

ABSENCES_BY_INSTANT = f"""
SELECT Date, Shift, Unit, Facility, CAST(sum(Number_Needed) AS BIGINT) AS Total_Needed
FROM ({ENRICHED_CALLOUTS}) GROUP BY Date, Shift, Unit, Facility
"""

ABSENCES_BY_DAY = f"""
SELECT CAST(Date AS DATE) AS Date, Shift, Unit, Facility, CAST(sum(Number_Needed) AS BIGINT) AS Total_Needed
FROM ({ENRICHED_CALLOUTS}) GROUP BY CAST(Date AS DATE), Shift, Unit, Facility
"""

DEMAND_BY_SLOT = f"""
SELECT DOW, Shift, Unit, Facility, CAST(sum(Number_Needed) AS BIGINT) AS Number_Needed
FROM ({UNFILLED_SUMMARY_ALIGNED}) GROUP BY DOW, Shift, Unit, Facility
ORDER BY Number_Needed DESC NULLS LAST, DOW NULLS FIRST, Shift NULLS FIRST, Unit NULLS FIRST, Facility NULLS FIRST
"""

DEMAND_BY_REASON = f"""
SELECT Reason, CAST(sum(Number_Needed) AS BIGINT) AS Number_Needed
FROM ({ENRICHED_CALLOUTS}) GROUP BY Reason
ORDER BY Number_Needed ASC NULLS FIRST, Reason ASC NULLS FIRST
"""

_CODE_MATCHES = """
SELECT c.*, f.Short IS NOT NULL AS facility_known, m.Short IS NOT NULL AS unit_known
FROM callouts c
LEFT JOIN (SELECT DISTINCT Short FROM facilities) f ON c.Facility = f.Short
LEFT JOIN (SELECT DISTINCT Short FROM med_units) m ON c.Unit = m.Short
"""

UNMATCHED_CALLOUT_CODES = f"""
SELECT Facility, Unit, facility_known, unit_known, count(*) AS callout_rows,
       CAST(sum(Number_Needed) AS BIGINT) AS needed
FROM ({_CODE_MATCHES}) WHERE NOT (facility_known AND unit_known)
GROUP BY Facility, Unit, facility_known, unit_known
"""

CALLOUTS_QUARANTINE = f"""
SELECT * EXCLUDE (facility_known, unit_known, r),
       list_filter(r, lambda x: x IS NOT NULL) AS failed_rules
FROM (
  SELECT *, [
    CASE WHEN Date IS NULL THEN 'date_missing' END,
    CASE WHEN Number_Needed IS NULL OR Number_Needed < 1 OR Number_Needed > 5 THEN 'need_invalid' END,
    CASE WHEN Filled IS NULL THEN 'filled_missing' END,
    CASE WHEN Shift IS NULL OR Shift NOT IN ('Day', 'Evening', 'Night') THEN 'shift_invalid' END,
    CASE WHEN Reason IS NULL OR Reason NOT IN
      ('Sick', 'Family Emergency', 'No-Show', 'Vacation', 'Training', 'PTO') THEN 'reason_invalid' END,
    CASE WHEN NOT facility_known THEN 'facility_unknown' END,
    CASE WHEN NOT unit_known THEN 'unit_unknown' END
  ] AS r
  FROM ({_CODE_MATCHES})
)
WHERE len(list_filter(r, lambda x: x IS NOT NULL)) > 0
"""

UNFILLED_RATE_BY_FACILITY_UNIT = f"""
SELECT Facility, Unit, count(*) AS callouts, count(Filled) AS known_filled,
       CAST(count(*) FILTER (WHERE Filled = false) AS BIGINT) AS unfilled,
       CASE WHEN count(Filled) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE Filled = false) / count(Filled) END AS unfilled_share,
       CAST(coalesce(sum(Number_Needed) FILTER (WHERE Filled = false), 0) AS BIGINT) AS unfilled_needed
FROM ({ENRICHED_CALLOUTS}) GROUP BY Facility, Unit
"""

WEEKLY_DEMAND_BY_FACILITY = f"""
SELECT CAST(date_trunc('week', Date) AS DATE) AS week_start, Facility, count(*) AS callouts,
       CAST(coalesce(sum(Number_Needed), 0) AS BIGINT) AS needed,
       CAST(coalesce(sum(Number_Needed) FILTER (WHERE Filled = false), 0) AS BIGINT) AS unfilled_needed
FROM ({ENRICHED_CALLOUTS}) WHERE Date IS NOT NULL GROUP BY 1, 2
"""

STAFF_HOURS_BASELINE = """
SELECT avg(HrsThisYear) AS avg_hrs_this_year, avg(AvgWeeklyHrs) AS avg_weekly_hrs FROM staff_roster
"""

STAFF_WEIGHTS_MEAN = """
SELECT *, HrsThisYear / (SELECT avg(HrsThisYear) FROM staff_roster) AS HrsThisYearWeight,
          AvgWeeklyHrs / (SELECT avg(AvgWeeklyHrs) FROM staff_roster) AS AvgWeeklyWeight
FROM staff_roster
"""

STAFF_WEIGHTS_ROUNDED_MEAN = """
SELECT *, HrsThisYear / (SELECT printf('%.2f', avg(HrsThisYear))::DOUBLE FROM staff_roster) AS HrsThisYearWeight,
          AvgWeeklyHrs / (SELECT printf('%.2f', avg(AvgWeeklyHrs))::DOUBLE FROM staff_roster) AS AvgWeeklyWeight
FROM staff_roster
"""

STAFF_WEIGHTS_FIXED = """
SELECT *, '400' AS index, HrsThisYear / 400.0 AS HrsThisYearWeight, AvgWeeklyHrs / 40.0 AS AvgWeeklyWeight
FROM staff_roster
"""

STAFF_WEIGHTS_MEDIAN = """
SELECT *, HrsThisYear / (SELECT median(HrsThisYear) FROM staff_roster) AS HrsThisYearWeight,
          AvgWeeklyHrs / (SELECT median(AvgWeeklyHrs) FROM staff_roster) AS AvgWeeklyWeight
FROM staff_roster
"""

STAFF_MINIMUM_HOURS = "SELECT * FROM staff_roster WHERE HrsThisYear >= 260"

HEAVY_WORKERS = f"SELECT * FROM ({STAFF_WEIGHTS_MEAN}) WHERE HrsThisYearWeight > 1 AND AvgWeeklyWeight > 1"
LIGHT_WORKERS = f"SELECT * FROM ({STAFF_WEIGHTS_MEAN}) WHERE HrsThisYearWeight < 1 AND AvgWeeklyWeight < 1"
HEAVY_WORKERS_YEARLY = f"SELECT * FROM ({STAFF_WEIGHTS_ROUNDED_MEAN}) WHERE HrsThisYearWeight > 1"
LIGHT_WORKERS_YEARLY = f"SELECT * FROM ({STAFF_WEIGHTS_ROUNDED_MEAN}) WHERE HrsThisYearWeight < 1"

STAFF_AVAILABILITY = """
SELECT Credentials, Shift, Unit, count(*) AS "count" FROM staff_roster GROUP BY Credentials, Shift, Unit
"""

QUALITY_RULE_METRICS = """
SELECT 'Minimum_Hours_Met' AS rule_name,
       CAST(count(*) FILTER (WHERE HrsThisYear >= 260) AS BIGINT) AS passed,
       CAST(count(*) - count(*) FILTER (WHERE HrsThisYear >= 260) AS BIGINT) AS failed
FROM staff_roster
"""

# Ties on (landed_at, roster_file) are broken by the remaining columns, largest
# first with NULL lowest, as the Spark job's struct maximum does.
CURRENT_ROSTER = """
SELECT * FROM staff_roster
QUALIFY row_number() OVER (PARTITION BY SSN ORDER BY landed_at DESC, roster_file DESC,
  FName DESC NULLS LAST, LName DESC NULLS LAST, Credentials DESC NULLS LAST, DateAvailable DESC NULLS LAST,
  Shift DESC NULLS LAST, Unit DESC NULLS LAST, Phone DESC NULLS LAST, HrsThisYear DESC NULLS LAST,
  AvgWeeklyHrs DESC NULLS LAST) = 1
"""

STAFF_AVAILABILITY_CURRENT = f"""
SELECT Credentials, Shift, Unit, count(*) AS "count" FROM ({CURRENT_ROSTER}) GROUP BY Credentials, Shift, Unit
"""

_TRACKED = ["FName", "LName", "Credentials", "DateAvailable", "Shift", "Unit", "Phone", "HrsThisYear", "AvgWeeklyHrs"]
_CHANGED = "list_filter([" + ", ".join(
    f"CASE WHEN {c} IS DISTINCT FROM p_{c} THEN '{c}' END" for c in _TRACKED) + "], lambda x: x IS NOT NULL)"

STAFF_CHANGE_FEED = f"""
WITH d AS (SELECT DISTINCT SSN, roster_file, landed_at, {", ".join(_TRACKED)} FROM staff_roster),
l AS (
  SELECT *, lag(roster_file) OVER w AS p_file, {", ".join(f"lag({c}) OVER w AS p_{c}" for c in _TRACKED)}
  FROM d WINDOW w AS (PARTITION BY SSN ORDER BY landed_at, roster_file,
                      {", ".join(f"{c} NULLS FIRST" for c in _TRACKED)})
)
SELECT SSN, roster_file, landed_at,
       CASE WHEN p_file IS NULL THEN 'insert' ELSE 'update' END AS change_type,
       CASE WHEN p_file IS NULL THEN []::VARCHAR[] ELSE {_CHANGED} END AS changed_columns
FROM l WHERE p_file IS NULL OR len({_CHANGED}) > 0
"""

_OPEN_SLOTS = f"""
SELECT CAST(Date AS DATE) AS day, Shift, Unit, CAST(coalesce(sum(Number_Needed), 0) AS BIGINT) AS unfilled_needed
FROM ({UNFILLED_CALLOUTS})
WHERE Date IS NOT NULL AND Shift IS NOT NULL AND Unit IS NOT NULL
GROUP BY 1, 2, 3
"""

UNFILLED_SLOT_COVERAGE = f"""
WITH cur AS ({CURRENT_ROSTER}), slots AS ({_OPEN_SLOTS}),
a AS (
  SELECT s.day, s.Shift, s.Unit, s.unfilled_needed,
         CAST(count(c.SSN) AS BIGINT) AS available_staff
  FROM slots s LEFT JOIN cur c
    ON c.Shift = s.Shift AND c.Unit = s.Unit AND c.DateAvailable <= s.day
  GROUP BY 1, 2, 3, 4
)
SELECT *, unfilled_needed - available_staff AS gap FROM a
"""

FACILITY_SLOT_COVERAGE = f"""
WITH cur AS ({CURRENT_ROSTER}),
slots AS (
  SELECT CAST(Date AS DATE) AS day, Shift, Unit, Facility, CAST(coalesce(sum(Number_Needed), 0) AS BIGINT) AS unfilled_needed
  FROM ({UNFILLED_CALLOUTS}) WHERE Date IS NOT NULL AND Shift IS NOT NULL AND Unit IS NOT NULL GROUP BY ALL
),
a AS (
  SELECT s.*, CAST(count(DISTINCT c.SSN) AS BIGINT) AS available_staff
  FROM slots s LEFT JOIN (SELECT c.*, f.Facility FROM cur c JOIN staff_facilities f USING (SSN)) c
    ON c.Shift = s.Shift AND c.Unit = s.Unit AND c.Facility = s.Facility AND c.DateAvailable <= s.day
  GROUP BY ALL
)
SELECT *, unfilled_needed - available_staff AS gap FROM a
"""

OPEN_SHIFT_FILL_TIME = """
WITH a AS (
  SELECT request_id, SSN, min(answered_at) AS done FROM callout_offers
  WHERE answer = 'accepted' AND answered_at IS NOT NULL GROUP BY ALL
),
r AS (
  SELECT *, list_extract((SELECT list(a.done ORDER BY a.done) FROM a WHERE a.request_id = q.request_id), Number_Needed) AS done
  FROM callout_requests q WHERE Date IS NOT NULL AND Number_Needed >= 1
)
SELECT CAST(date_trunc('week', Date) AS DATE) AS week_start, Facility, Unit, count(*) AS requests, count(done) AS filled,
       avg(date_diff('microsecond', Date, done) / 3.6e9) AS mean_hours,
       median(date_diff('microsecond', Date, done) / 3.6e9) AS median_hours
FROM r GROUP BY ALL
"""

CALLOUT_ACCEPTANCE_BY_PERSON = f"""
WITH o AS (
  SELECT SSN, request_id, coalesce(bool_or(answer = 'accepted'), false) AS yes, coalesce(bool_or(answer = 'declined'), false) AS no
  FROM callout_offers GROUP BY ALL
)
SELECT o.SSN, c.FName, c.LName, c.Credentials, count(*) AS offered, count(*) FILTER (WHERE yes) AS accepted,
       count(*) FILTER (WHERE no AND NOT yes) AS declined, count(*) FILTER (WHERE NOT yes AND NOT no) AS unanswered,
       count(*) FILTER (WHERE yes) / count(*) AS acceptance_rate
FROM o LEFT JOIN ({CURRENT_ROSTER}) c USING (SSN) GROUP BY ALL
"""

NEXT_PEOPLE_TO_ASK = f"""
WITH cur AS ({CURRENT_ROSTER}), rates AS ({CALLOUT_ACCEPTANCE_BY_PERSON}),
still_open AS (
  SELECT r.request_id, r.Date, r.Shift, r.Unit, r.Facility, r.Number_Needed - count(DISTINCT o.SSN) AS still_needed
  FROM callout_requests r LEFT JOIN callout_offers o ON o.request_id = r.request_id AND o.answer = 'accepted'
  GROUP BY r.request_id, r.Date, r.Shift, r.Unit, r.Facility, r.Number_Needed HAVING count(DISTINCT o.SSN) < r.Number_Needed
),
busy AS (
  SELECT DISTINCT CAST(r.Date AS DATE) AS day, o.SSN FROM callout_offers o JOIN callout_requests r USING (request_id)
  WHERE o.answer = 'accepted'
)
SELECT s.request_id, CAST(row_number() OVER (PARTITION BY s.request_id
         ORDER BY rates.acceptance_rate DESC NULLS LAST, c.SSN) AS INTEGER) AS rank,
       c.SSN, c.FName, c.LName, c.Phone, rates.acceptance_rate
FROM still_open s JOIN cur c ON c.Shift = s.Shift AND c.Unit = s.Unit AND c.DateAvailable <= CAST(s.Date AS DATE)
JOIN (SELECT DISTINCT SSN, Facility FROM staff_facilities) f ON f.SSN = c.SSN AND f.Facility = s.Facility
LEFT JOIN rates ON rates.SSN = c.SSN
WHERE NOT EXISTS (SELECT 1 FROM callout_offers o WHERE o.request_id = s.request_id AND o.SSN = c.SSN)
  AND NOT EXISTS (SELECT 1 FROM busy b WHERE b.day = CAST(s.Date AS DATE) AND b.SSN = c.SSN)
QUALIFY rank <= still_needed
"""

CALLBACK_CANDIDATES = f"""
WITH cur AS ({CURRENT_ROSTER}), slots AS ({_OPEN_SLOTS})
SELECT s.day, s.Shift, s.Unit,
       CAST(row_number() OVER (PARTITION BY s.day, s.Shift, s.Unit
            ORDER BY c.HrsThisYear, c.AvgWeeklyHrs NULLS LAST, c.SSN) AS INTEGER) AS rank,
       c.SSN, c.FName, c.LName,
       c.HrsThisYear / (SELECT avg(HrsThisYear) FROM cur) AS HrsThisYearWeight
FROM slots s JOIN cur c
  ON c.Shift = s.Shift AND c.Unit = s.Unit AND c.DateAvailable <= s.day AND c.HrsThisYear IS NOT NULL
QUALIFY rank <= 5
"""

RELANDED_FILE_REPORT = """
WITH f AS (
  SELECT folder, file_name, min(landed_at) AS landed_at, count(*) AS n,
         string_agg(regexp_replace(line, '\\r$', ''), chr(10) ORDER BY line_no) AS content
  FROM landing_lines GROUP BY folder, file_name
),
r AS (
  SELECT *, first_value(file_name) OVER w AS first_file_name, row_number() OVER w AS rn
  FROM f WINDOW w AS (PARTITION BY folder, n, content ORDER BY landed_at, file_name)
)
SELECT folder, file_name, first_file_name, n - 1 AS data_rows FROM r WHERE rn > 1
"""


def _h(column: str) -> str:
    return f"('0x' || substr(md5('42:{column}:' || row_id), 1, 8))::BIGINT"


def _list(values) -> str:
    return "[" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + "]"


GENERATE_CALLOUT_BACKFILL = f"""
WITH p AS (SELECT count(*) AS n, CAST(max(landed_at) AS DATE) AS as_of FROM callouts),
u AS (SELECT list_sort(list(Short)) AS codes FROM med_units),
f AS (SELECT list_sort(list(Short)) AS codes FROM facilities),
r AS (SELECT unnest(range(n)) AS row_id, as_of FROM p)
SELECT row_id,
  CAST(date_trunc('year', as_of) + to_days(CAST({_h('date')} % dayofyear(as_of) AS INTEGER)) AS TIMESTAMP) AS Date,
  ['Day', 'Evening', 'Night'][{_h('shift')} % 3 + 1] AS Shift,
  u.codes[{_h('unit')} % len(u.codes) + 1] AS Unit,
  CAST(1 + {_h('number_needed')} % 5 AS INTEGER) AS Number_Needed,
  ['Sick', 'Family Emergency', 'No-Show', 'Vacation', 'Training', 'PTO'][{_h('reason')} % 6 + 1] AS Reason,
  f.codes[{_h('facility')} % len(f.codes) + 1] AS Facility,
  {_h('filled')} % 100 < 70 AS Filled
FROM r, u, f
"""

GENERATE_STAFF = f"""
WITH p AS (SELECT count(*) AS n, CAST(max(landed_at) AS DATE) AS as_of FROM staff_roster),
u AS (SELECT list_sort(list(Short)) AS codes FROM med_units),
c AS (SELECT list_sort(list(Short)) AS codes FROM nurse_positions),
r AS (SELECT unnest(range(n)) AS row_id, as_of FROM p),
s AS (SELECT *, (row_id * 37499629) % 100000000 AS scr FROM r)
SELECT row_id,
  {_list(FIRST_NAMES)}[{_h('fname')} % {len(FIRST_NAMES)} + 1] AS FName,
  {_list(LAST_NAMES)}[{_h('lname')} % {len(LAST_NAMES)} + 1] AS LName,
  c.codes[{_h('credentials')} % len(c.codes) + 1] AS Credentials,
  CAST(date_trunc('month', as_of) AS DATE) + CAST({_h('dateavailable')} % day(last_day(as_of)) AS INTEGER)
    AS DateAvailable,
  ['Day', 'Evening', 'Night'][{_h('shift')} % 3 + 1] AS Shift,
  u.codes[{_h('unit')} % len(u.codes) + 1] AS Unit,
  printf('(%03d) 555-%04d', 200 + {_h('area')} % 800, {_h('phone')} % 10000) AS Phone,
  printf('9%02d-%02d-%04d', scr // 1000000, (scr // 10000) % 100, scr % 10000) AS SSN,
  CAST(250 + {_h('hrsthisyear')} % 311 AS BIGINT) AS HrsThisYear,
  CAST(30 + {_h('avgweeklyhrs')} % 21 AS BIGINT) AS AvgWeeklyHrs
FROM s, u, c
"""


def _counts(tables: dict[str, str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})"
        for name, sql in tables.items())


BATCH_REFRESH = _counts({
    "weighted_staff": STAFF_WEIGHTS_MEAN,
    "enriched_callouts": ENRICHED_CALLOUTS,
    "unfilled_callouts": UNFILLED_CALLOUTS,
    "unfilled_summary": UNFILLED_SUMMARY,
    "staff_availability": STAFF_AVAILABILITY,
    "staff_absences": ABSENCES_BY_DAY,
    "heavy_workers": HEAVY_WORKERS,
    "light_workers": LIGHT_WORKERS,
})

BATCH_REFRESH_ROUNDED_MEAN = _counts({
    "weighted_staff": STAFF_WEIGHTS_ROUNDED_MEAN,
    "enriched_callouts": ENRICHED_CALLOUTS_WIDE,
    "unfilled_callouts": f"SELECT * FROM ({ENRICHED_CALLOUTS_WIDE}) WHERE Filled = false",
    "unfilled_summary": UNFILLED_SUMMARY_ALIGNED,
    "staff_availability": STAFF_AVAILABILITY,
    "staff_absences": ABSENCES_BY_INSTANT,
    "heavy_workers": HEAVY_WORKERS_YEARLY,
    "light_workers": LIGHT_WORKERS_YEARLY,
})

ENRICHED_MERGED_LAYOUT = f"""
SELECT *, CAST(NULL AS VARCHAR) AS Facility_Name, CAST(NULL AS VARCHAR) AS unit_description
FROM ({ENRICHED_CALLOUTS_WIDE})
"""

_ROSTER = ["FName", "LName", "Credentials", "DateAvailable", "Shift", "Unit", "Phone", "SSN",
           "HrsThisYear", "AvgWeeklyHrs", "roster_file", "landed_at"]
_WEIGHTED = _ROSTER + ["HrsThisYearWeight", "AvgWeeklyWeight"]
_TABLE_COLUMNS = {
    "unfilled_summary": ["DOW", "Date", "Shift", "Unit", "Number_Needed", "Reason", "Facility"],
    "staff_availability": ["Credentials", "Shift", "Unit", "count"],
    "staff_absences": ["Date", "Shift", "Unit", "Facility", "Total_Needed"],
    "heavy_workers": _WEIGHTED,
    "light_workers": _WEIGHTED,
    "weighted_staff": _WEIGHTED,
    "enriched_callouts": ["Date", "Shift", "Unit", "Number_Needed", "Reason", "Facility",
                          "Facility_Name", "Filled", "unit_description"],
    "unfilled_callouts": ["Date", "Shift", "Unit", "Number_Needed", "Reason", "Facility",
                          "Facility_Name", "Filled", "unit_description"],
}
_GOLD = ["unfilled_summary", "staff_availability", "staff_absences", "heavy_workers", "light_workers"]
_SILVER = ["weighted_staff", "enriched_callouts", "unfilled_callouts"]
_PERSONAL = {"FName", "LName", "Phone", "SSN"}

_MANIFEST_ROWS = (
    [("external", "gold", t, c) for t in _GOLD for c in _TABLE_COLUMNS[t] if c not in _PERSONAL]
    + [("internal", "silver", t, c) for t in _GOLD + _SILVER for c in _TABLE_COLUMNS[t]]
)

PUBLISH_MANIFEST = "SELECT * FROM (VALUES " + ", ".join(
    f"('{s}', '{sc}', '{t}', '{c}')" for s, sc, t, c in _MANIFEST_ROWS
) + ") AS m(share, schema_name, table_name, column_name)"

LATE_LANDING_REPORT = """
SELECT CAST(date_trunc('week', "Date") AS DATE) AS week_start, Facility, count(*) AS callouts,
       count(*) FILTER (WHERE d <= 0) AS same_day,
       count(*) FILTER (WHERE d BETWEEN 1 AND 7) AS within_week,
       count(*) FILTER (WHERE d BETWEEN 8 AND 31) AS within_month,
       count(*) FILTER (WHERE d > 31) AS later,
       CAST(max(d) AS INTEGER) AS max_days_late
FROM (SELECT *, date_diff('day', CAST("Date" AS DATE), CAST(landed_at AS DATE)) AS d FROM callouts)
WHERE "Date" IS NOT NULL
GROUP BY 1, 2
"""

DUPLICATE_CALLOUT_DELIVERIES = """
SELECT *, count(*) AS copies FROM callouts GROUP BY ALL HAVING count(*) > 1
"""

ROSTER_HOURS_OUTLIERS = """
SELECT * EXCLUDE (r), list_filter(r, lambda x: x IS NOT NULL) AS issues
FROM (
  SELECT *, [
    CASE WHEN HrsThisYear IS NULL THEN 'hrs_this_year_missing' END,
    CASE WHEN HrsThisYear < 250 OR HrsThisYear > 560 THEN 'hrs_this_year_out_of_range' END,
    CASE WHEN AvgWeeklyHrs IS NULL THEN 'avg_weekly_missing' END,
    CASE WHEN AvgWeeklyHrs < 30 OR AvgWeeklyHrs > 50 THEN 'avg_weekly_out_of_range' END
  ] AS r
  FROM staff_roster
)
WHERE len(list_filter(r, lambda x: x IS NOT NULL)) > 0
"""

GENERATE_LIVE_CALLOUTS = f"""
WITH p AS (SELECT count(*) AS n,
                  timezone('US/Mountain', date_trunc('second', max(landed_at)) AT TIME ZONE 'UTC') AS stamp
           FROM callouts),
u AS (SELECT list_sort(list(Short)) AS codes FROM med_units),
f AS (SELECT list_sort(list(Short)) AS codes FROM facilities),
r AS (SELECT unnest(range(n)) AS row_id, stamp FROM p)
SELECT row_id, CAST(stamp AS TIMESTAMP) AS "Date",
  ['Day', 'Evening', 'Night'][{_h('shift')} % 3 + 1] AS Shift,
  u.codes[{_h('unit')} % len(u.codes) + 1] AS Unit,
  CAST(1 + {_h('number_needed')} % 5 AS INTEGER) AS Number_Needed,
  ['Sick', 'Family Emergency', 'No-Show', 'Vacation', 'Training', 'PTO'][{_h('reason')} % 6 + 1] AS Reason,
  f.codes[{_h('facility')} % len(f.codes) + 1] AS Facility,
  {_h('filled')} % 100 < 70 AS Filled
FROM r, u, f
"""

LANDED_CALLOUTS_TEXT = """
SELECT strftime("Date", '%Y-%m-%d %H:%M:%S') AS "Date", Shift, Unit, CAST(Number_Needed AS VARCHAR) AS Number_Needed,
       Reason, Facility, CASE WHEN Filled THEN 'true' WHEN NOT Filled THEN 'false' END AS Filled
FROM callouts
"""
