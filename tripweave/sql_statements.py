"""Independent SQL statements of what the reports return, for checking them in tests.

Each constant is plain SQL for DuckDB over the four input tables registered as
views under their own names (``yellow_trips``, ``green_trips``,
``landing_files``, ``source_config``). They restate the whole job (discovery,
casts, deduplication, rules, routing) from the raw tables, so a report that
agrees with its statement agrees with the job's definition, not merely with
the library's own intermediate tables.
"""

from __future__ import annotations

# Business key columns, in their published order.
KEY = "VendorID, pickup_datetime, dropoff_datetime, passenger_count, total_amount, taxi_type"

# Accepted timestamp text: date, space or 'T', time, optional fraction of 1-6 digits.
TS_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"

# Shared definitions: discovered files, standardized rows of both sources,
# deduplicated and labelled trips, curated and quarantine rows.
PIPELINE = rf"""
WITH disc AS (
    SELECT c.taxi_type, l.path, l.file_name, c.file_prefix
    FROM landing_files l JOIN source_config c ON l.source_dir = c.landing_dir
    WHERE suffix(l.file_name, '.parquet')
),
y_raw AS (
    SELECT * FROM yellow_trips
    WHERE landing_path IN (SELECT path FROM disc WHERE taxi_type = 'yellow')
),
g_raw AS (
    SELECT *,
        regexp_replace(lpep_pickup_datetime, '^\s+|\s+$', '', 'g') AS pu_txt,
        regexp_replace(lpep_dropoff_datetime, '^\s+|\s+$', '', 'g') AS do_txt
    FROM green_trips
    WHERE landing_path IN (SELECT path FROM disc WHERE taxi_type = 'green')
),
y_std AS (
    SELECT 'yellow' AS taxi_type,
        TRY_CAST(VendorID AS INTEGER) AS VendorID,
        CASE WHEN isfinite(passenger_count)
                  AND trunc(passenger_count) BETWEEN -2147483648 AND 2147483647
             THEN CAST(trunc(passenger_count) AS INTEGER) END AS passenger_count,
        CAST(total_amount AS DOUBLE) AS total_amount,
        CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup_datetime,
        CAST(tpep_dropoff_datetime AS TIMESTAMP) AS dropoff_datetime,
        regexp_extract(landing_path, '[^/]*$') AS _source_file,
        landing_path,
        VendorID AS raw_vendor, passenger_count AS raw_passengers, total_amount AS raw_amount,
        CAST(tpep_pickup_datetime AS VARCHAR) AS raw_pickup,
        CAST(tpep_dropoff_datetime AS VARCHAR) AS raw_dropoff
    FROM y_raw
),
g_std AS (
    SELECT 'green' AS taxi_type,
        TRY_CAST(VendorID AS INTEGER) AS VendorID,
        CASE WHEN isfinite(passenger_count)
                  AND trunc(passenger_count) BETWEEN -2147483648 AND 2147483647
             THEN CAST(trunc(passenger_count) AS INTEGER) END AS passenger_count,
        CAST(total_amount AS DOUBLE) AS total_amount,
        CASE WHEN regexp_matches(pu_txt, '{TS_TEXT}')
             THEN TRY_CAST(replace(pu_txt, 'T', ' ') AS TIMESTAMP) END AS pickup_datetime,
        CASE WHEN regexp_matches(do_txt, '{TS_TEXT}')
             THEN TRY_CAST(replace(do_txt, 'T', ' ') AS TIMESTAMP) END AS dropoff_datetime,
        regexp_extract(landing_path, '[^/]*$') AS _source_file,
        landing_path,
        VendorID AS raw_vendor, passenger_count AS raw_passengers, total_amount AS raw_amount,
        lpep_pickup_datetime AS raw_pickup, lpep_dropoff_datetime AS raw_dropoff
    FROM g_raw
),
bronze AS (SELECT * FROM y_std UNION ALL SELECT * FROM g_std),
dedup AS (SELECT DISTINCT {KEY} FROM bronze),
lab0 AS (
    SELECT *, list_filter([
        CASE WHEN total_amount IS NULL THEN 'null_total_amount' END,
        CASE WHEN total_amount <= 0 THEN 'non_positive_total_amount' END,
        CASE WHEN passenger_count <= 0 THEN 'non_positive_passenger_count' END,
        CASE WHEN pickup_datetime IS NULL THEN 'null_pickup_datetime' END,
        CASE WHEN dropoff_datetime IS NULL THEN 'null_dropoff_datetime' END,
        CASE WHEN dropoff_datetime <= pickup_datetime THEN 'non_positive_trip_duration' END,
        CASE WHEN epoch_us(dropoff_datetime) // 1000000 - epoch_us(pickup_datetime) // 1000000
                  > 24 * 3600 THEN 'trip_duration_too_long' END,
        CASE WHEN pickup_datetime < TIMESTAMP '2023-01-01 00:00:00' THEN 'pickup_before_range' END,
        CASE WHEN pickup_datetime >= TIMESTAMP '2023-06-01 00:00:00' THEN 'pickup_after_range' END
    ], lambda x: x IS NOT NULL) AS dq_failures
    FROM dedup
),
lab AS (
    SELECT *, CASE WHEN len(dq_failures) = 0 THEN 'PASS' ELSE 'FAIL' END AS dq_status FROM lab0
),
curated AS (
    SELECT {KEY},
        CAST(year(pickup_datetime) AS INTEGER) AS pickup_year,
        CAST(month(pickup_datetime) AS INTEGER) AS pickup_month
    FROM lab WHERE dq_status = 'PASS'
),
quarantine AS (
    SELECT {KEY}, array_to_string(dq_failures, ',') AS dq_failures, dq_status
    FROM lab WHERE dq_status = 'FAIL'
)
"""


def _half_up(num: str, den: str, scale: int) -> str:
    """SQL for num/den rounded half away from zero to 2 places; num is in 1/scale units."""
    factor = 100 // scale
    n = f"CAST({num} AS HUGEINT)"
    return (f"CASE WHEN {den} > 0 THEN sign({n}) * ((abs({n}) * {2 * factor} + {den}) "
            f"// (2 * {den})) / 100.0 END")


def _with(body: str) -> str:
    return PIPELINE + body


RULES = ("null_total_amount", "non_positive_total_amount", "non_positive_passenger_count",
         "null_pickup_datetime", "null_dropoff_datetime", "non_positive_trip_duration",
         "trip_duration_too_long", "pickup_before_range", "pickup_after_range")
RULE_LIST = ", ".join(f"('{r}', {i})" for i, r in enumerate(RULES))

MONTHLY_AVG_AMOUNT_YELLOW = _with(f"""
SELECT pickup_year, pickup_month,
    CASE WHEN bool_or(isnan(total_amount)) THEN 'NaN'::DOUBLE
         ELSE {_half_up('sum(round(total_amount * 100))', 'count(total_amount)', 100)} END
        AS media_total_amount,
    count(*) AS qtd_corridas
FROM curated WHERE taxi_type = 'yellow'
GROUP BY 1, 2 ORDER BY 1, 2
""")

MONTHLY_AVG_AMOUNT_BY_SOURCE = _with(f"""
SELECT taxi_type, pickup_year, pickup_month,
    CASE WHEN bool_or(isnan(total_amount)) THEN 'NaN'::DOUBLE
         ELSE {_half_up('sum(round(total_amount * 100))', 'count(total_amount)', 100)} END
        AS media_total_amount,
    count(*) AS qtd_corridas
FROM curated GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
""")

MONTHLY_REVENUE_BY_SOURCE = _with("""
SELECT taxi_type, pickup_year, pickup_month,
    CASE WHEN bool_or(isnan(total_amount)) THEN 'NaN'::DOUBLE
         ELSE sum(CASE WHEN isfinite(total_amount)
                       THEN CAST(round(total_amount * 100) AS HUGEINT) END) / 100.0 END AS revenue,
    count(*) AS trips
FROM curated GROUP BY 1, 2, 3
""")

MEAN_MONTHLY_REVENUE_YELLOW = _with(f"""
, monthly AS (
    SELECT pickup_year, pickup_month,
        sum(CASE WHEN isfinite(total_amount) THEN CAST(round(total_amount * 100) AS HUGEINT) END) AS s
    FROM curated WHERE taxi_type = 'yellow' GROUP BY 1, 2
)
SELECT {_half_up('sum(s)', 'count(*)', 100)} AS receita_media_por_mes FROM monthly
""")

HOURLY_PASSENGERS_MAY = _with(f"""
SELECT CAST(hour(pickup_datetime) AS INTEGER) AS hora_do_dia,
    {_half_up('sum(passenger_count)', 'count(*)', 1)} AS media_passageiros,
    count(*) AS qtd_corridas
FROM curated
WHERE pickup_year = 2023 AND pickup_month = 5
  AND passenger_count IS NOT NULL AND passenger_count > 0
GROUP BY 1 ORDER BY 1
""")

HOURLY_PASSENGERS_BY_MONTH = _with(f"""
SELECT pickup_year, pickup_month, taxi_type, CAST(hour(pickup_datetime) AS INTEGER) AS hora_do_dia,
    {_half_up('sum(passenger_count)', 'count(*)', 1)} AS media_passageiros,
    count(*) AS qtd_corridas
FROM curated WHERE passenger_count IS NOT NULL AND passenger_count > 0
GROUP BY 1, 2, 3, 4
""")

BRONZE_DEFECT_PROFILE = _with("""
SELECT taxi_type, count(*) AS total,
    count(*) FILTER (WHERE passenger_count IS NULL) AS passenger_null,
    count(*) FILTER (WHERE total_amount <= 0) AS amount_nao_positivo,
    count(*) FILTER (WHERE pickup_datetime < TIMESTAMP '2023-01-01') AS antes_jan,
    count(*) FILTER (WHERE pickup_datetime >= TIMESTAMP '2023-06-01') AS depois_mai
FROM bronze GROUP BY 1
""")

AMOUNT_SUMMARY = _with("""
SELECT count(total_amount) AS count, avg(total_amount) AS mean,
    stddev_samp(total_amount) AS stddev, min(total_amount) AS min, max(total_amount) AS max
FROM bronze WHERE taxi_type = 'yellow'
""")

BRONZE_MONTHLY_VOLUME = _with("""
SELECT taxi_type, strftime(pickup_datetime, '%Y-%m') AS mes, count(*) AS count
FROM bronze GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST
""")

QUARANTINE_AUDIT_COMBINATION = _with("""
SELECT dq_failures, count(*) AS qtd FROM quarantine GROUP BY 1 ORDER BY 2 DESC, 1
""")

QUARANTINE_AUDIT_TOP20 = _with("""
SELECT CAST(row_number() OVER (ORDER BY qtd DESC, dq_failures) AS INTEGER) AS rank_no,
    dq_failures, qtd
FROM (SELECT dq_failures, count(*) AS qtd FROM quarantine GROUP BY 1)
ORDER BY qtd DESC, dq_failures LIMIT 20
""")

QUARANTINE_REASON_COUNTS = _with(f"""
, rules(reason, n) AS (VALUES {RULE_LIST}),
hits AS (SELECT unnest(string_split(dq_failures, ',')) AS reason FROM quarantine)
SELECT r.reason, (SELECT count(*) FROM hits h WHERE h.reason = r.reason) AS rows
FROM rules r ORDER BY r.n
""")

QUARANTINE_REASON_SHARE = _with(f"""
, rules(reason, n) AS (VALUES {RULE_LIST}, ('any', 99)),
hits AS (SELECT unnest(string_split(dq_failures, ',')) AS reason FROM quarantine),
q AS (SELECT count(*) AS q FROM quarantine),
d AS (SELECT count(*) AS d FROM dedup),
counts AS (
    SELECT r.reason, CASE WHEN r.reason = 'any' THEN (SELECT q FROM q)
        ELSE (SELECT count(*) FROM hits h WHERE h.reason = r.reason) END AS rows
    FROM rules r
)
SELECT reason, rows,
    CASE WHEN q > 0 THEN rows / q END AS share_of_quarantine,
    CASE WHEN d > 0 THEN rows / d END AS share_of_all
FROM counts, q, d
""")

QUARANTINE_RATE_BY_SOURCE = _with("""
SELECT taxi_type, count(*) AS deduplicated,
    count(*) FILTER (WHERE dq_status = 'PASS') AS passed,
    count(*) FILTER (WHERE dq_status = 'FAIL') AS failed,
    (count(*) FILTER (WHERE dq_status = 'FAIL')) / count(*) AS fail_rate
FROM lab GROUP BY 1
""")

LAYER_RECONCILIATION = _with("""
SELECT
    (SELECT count(*) FROM bronze WHERE taxi_type = 'yellow') AS bronze_yellow,
    (SELECT count(*) FROM bronze WHERE taxi_type = 'green') AS bronze_green,
    (SELECT count(*) FROM curated) AS silver_total,
    (SELECT count(*) FROM quarantine) AS quarantine,
    (SELECT count(*) FROM curated WHERE taxi_type = 'yellow') AS silver_yellow_view,
    (SELECT count(*) FROM bronze) - (SELECT count(*) FROM dedup) AS duplicates_removed,
    true AS balanced
""")

RATES_BY_MONTH = f"""
, rules(reason, n) AS (VALUES {RULE_LIST}),
m AS (SELECT *, strftime(pickup_datetime, '%Y-%m') AS month FROM lab),
rates AS (
    SELECT m.taxi_type, m.month, r.reason, count(*) AS checked,
        count(*) FILTER (WHERE list_contains(m.dq_failures, r.reason)) AS failed,
        (count(*) FILTER (WHERE list_contains(m.dq_failures, r.reason))) / count(*) AS rate
    FROM m, rules r GROUP BY 1, 2, 3
)
"""

RULE_FAILURE_RATE_BY_MONTH = _with(RATES_BY_MONTH + "SELECT * FROM rates")

RULE_RATE_ALERT = _with(RATES_BY_MONTH + """
, w AS (
    SELECT *, lag(month) OVER (PARTITION BY taxi_type, reason ORDER BY month) AS prev_month,
        lag(rate) OVER (PARTITION BY taxi_type, reason ORDER BY month) AS prev_rate
    FROM rates WHERE month BETWEEN '2023-01' AND '2023-05'
)
SELECT taxi_type, reason, month, rate, prev_rate, rate - prev_rate AS delta
FROM w
WHERE prev_month = strftime(CAST(month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
  AND rate - prev_rate > 0.01
""")

DEDUP_SUMMARY = _with(f"""
, per_key AS (SELECT {KEY}, count(*) AS n FROM bronze GROUP BY ALL)
SELECT taxi_type, sum(n)::BIGINT AS raw_rows, count(*) AS distinct_rows,
    (sum(n) - count(*))::BIGINT AS removed, count(*) FILTER (WHERE n > 1) AS dup_groups
FROM per_key GROUP BY 1
""")

DUPLICATE_GROUPS = _with(f"""
SELECT {KEY}, count(*) AS copies FROM bronze GROUP BY ALL HAVING count(*) > 1
""")

CROSS_FILE_DUPLICATES = _with(f"""
, kf AS (SELECT DISTINCT {KEY}, _source_file FROM bronze)
SELECT a.taxi_type, a._source_file AS file_a, b._source_file AS file_b, count(*) AS shared_keys
FROM kf a JOIN kf b
  ON a.taxi_type = b.taxi_type
 AND a.VendorID IS NOT DISTINCT FROM b.VendorID
 AND a.pickup_datetime IS NOT DISTINCT FROM b.pickup_datetime
 AND a.dropoff_datetime IS NOT DISTINCT FROM b.dropoff_datetime
 AND a.passenger_count IS NOT DISTINCT FROM b.passenger_count
 AND a.total_amount IS NOT DISTINCT FROM b.total_amount
 AND a._source_file < b._source_file
GROUP BY 1, 2, 3
""")

UNIFY_SOURCES = _with(f"SELECT {KEY} FROM bronze")
DEDUP_BUSINESS_KEY = _with("SELECT * FROM dedup")
DQ_LABEL = _with("SELECT * FROM lab")
SILVER_CURATED = _with("SELECT * FROM curated")
SILVER_QUARANTINE_ROWS = _with("SELECT * FROM quarantine")
SILVER_PARTITION_COUNTS = _with("""
SELECT pickup_year, pickup_month, taxi_type, count(*) AS trips FROM curated GROUP BY 1, 2, 3
""")
YELLOW_TRIPS_VIEW = _with("""
SELECT VendorID, passenger_count, total_amount,
    pickup_datetime AS tpep_pickup_datetime, dropoff_datetime AS tpep_dropoff_datetime
FROM curated WHERE taxi_type = 'yellow'
""")
YELLOW_VIEW_PERIOD = _with("""
SELECT VendorID, passenger_count, total_amount,
    pickup_datetime AS tpep_pickup_datetime, dropoff_datetime AS tpep_dropoff_datetime
FROM curated WHERE taxi_type = 'yellow'
  AND pickup_datetime >= TIMESTAMP '2023-03-01' AND pickup_datetime < TIMESTAMP '2023-04-01'
""")

RULE_CONDITIONS = {
    "null_total_amount": "total_amount IS NULL",
    "non_positive_total_amount": "total_amount <= 0",
    "non_positive_passenger_count": "passenger_count <= 0",
    "null_pickup_datetime": "pickup_datetime IS NULL",
    "null_dropoff_datetime": "dropoff_datetime IS NULL",
    "non_positive_trip_duration": "dropoff_datetime <= pickup_datetime",
    "trip_duration_too_long":
        "epoch_us(dropoff_datetime) // 1000000 - epoch_us(pickup_datetime) // 1000000 > 86400",
    "pickup_before_range": "pickup_datetime < TIMESTAMP '2023-01-01'",
    "pickup_after_range": "pickup_datetime >= TIMESTAMP '2023-06-01'",
    "nan_total_amount": "isnan(total_amount + 0)",
}


def rule_rows(name: str) -> str:
    """Deduplicated trips for which one rule's condition holds."""
    return _with(f"SELECT * FROM dedup WHERE {RULE_CONDITIONS[name]}")


STANDARDIZE_YELLOW = _with("""
SELECT VendorID, passenger_count, total_amount,
    pickup_datetime AS tpep_pickup_datetime, dropoff_datetime AS tpep_dropoff_datetime
FROM y_std
""")
STANDARDIZE_GREEN = _with("""
SELECT VendorID, passenger_count, total_amount,
    pickup_datetime AS lpep_pickup_datetime, dropoff_datetime AS lpep_dropoff_datetime
FROM g_std
""")

CAST_LOSSES = _with("""
, cols(column_name, n) AS (VALUES ('VendorID', 0), ('passenger_count', 1), ('total_amount', 2),
                                 ('pickup_datetime', 3), ('dropoff_datetime', 4))
SELECT b.taxi_type, c.column_name,
    count(*) FILTER (WHERE CASE c.n
        WHEN 0 THEN raw_vendor IS NOT NULL AND VendorID IS NULL
        WHEN 1 THEN raw_passengers IS NOT NULL AND passenger_count IS NULL
        WHEN 2 THEN raw_amount IS NOT NULL AND total_amount IS NULL
        WHEN 3 THEN raw_pickup IS NOT NULL AND pickup_datetime IS NULL
        ELSE raw_dropoff IS NOT NULL AND dropoff_datetime IS NULL END) AS lost_rows,
    count(*) FILTER (WHERE CASE c.n
        WHEN 0 THEN raw_vendor IS NULL WHEN 1 THEN raw_passengers IS NULL
        WHEN 2 THEN raw_amount IS NULL WHEN 3 THEN raw_pickup IS NULL
        ELSE raw_dropoff IS NULL END) AS raw_nulls
FROM bronze b, cols c GROUP BY 1, 2
""")

FRACTIONAL_PASSENGER_ROWS = _with("""
, raw AS (
    SELECT 'yellow' AS taxi_type, landing_path, passenger_count AS p FROM y_raw
    UNION ALL SELECT 'green', landing_path, passenger_count FROM g_raw
)
SELECT taxi_type, regexp_extract(landing_path, '[^/]*$') AS file_name,
    count(*) AS fractional_rows, count(*) FILTER (WHERE p > -1 AND p < 1) AS to_zero
FROM raw WHERE isfinite(p) AND p <> floor(p) GROUP BY 1, 2
""")

LINEAGE_FILE_COUNTS = _with("""
SELECT d.taxi_type, d.file_name AS source_file,
    (SELECT count(*) FROM bronze b WHERE b.taxi_type = d.taxi_type AND b._source_file = d.file_name)
        AS rows
FROM disc d
""")

LANDING_DISCOVERY = _with("""
SELECT taxi_type, path, file_name,
    CAST(row_number() OVER (PARTITION BY taxi_type ORDER BY encode(file_name), path) AS INTEGER)
        AS file_rank
FROM disc
""")

LANDING_GAPS = _with("""
, plan AS (
    SELECT taxi_type, file_prefix || printf('%04d-%02d', period_year, m) || '.parquet' AS file_name
    FROM (SELECT taxi_type, file_prefix, period_year, unnest(period_months) AS m FROM source_config)
),
both_ AS (
    SELECT coalesce(p.taxi_type, d.taxi_type) AS taxi_type,
        coalesce(p.file_name, d.file_name) AS file_name,
        p.file_name IS NOT NULL AS planned, d.file_name IS NOT NULL AS found
    FROM plan p FULL OUTER JOIN (SELECT taxi_type, file_name FROM disc) d
      ON p.taxi_type = d.taxi_type AND p.file_name = d.file_name
)
SELECT b.taxi_type, b.file_name,
    CASE WHEN starts_with(b.file_name, c.file_prefix) AND suffix(b.file_name, '.parquet')
          AND regexp_matches(b.file_name[length(c.file_prefix) + 1:length(b.file_name) - 8],
                             '^[0-9]{4}-[0-9]{2}$')
         THEN b.file_name[length(c.file_prefix) + 1:length(b.file_name) - 8] END AS period,
    CASE WHEN planned AND found THEN 'present' WHEN planned THEN 'missing' ELSE 'unplanned' END
        AS status
FROM both_ b JOIN source_config c ON b.taxi_type = c.taxi_type
""")

IGNORED_LANDING_ENTRIES = """
WITH trips AS (
    SELECT landing_path FROM yellow_trips UNION ALL SELECT landing_path FROM green_trips
)
SELECT l.path, l.file_name, l.source_dir,
    CASE WHEN l.source_dir NOT IN (SELECT landing_dir FROM source_config) THEN 'unknown_folder'
         ELSE 'not_parquet_suffix' END AS reason,
    (SELECT count(*) FROM trips t WHERE t.landing_path = l.path) AS trip_rows
FROM landing_files l
WHERE l.source_dir NOT IN (SELECT landing_dir FROM source_config)
   OR NOT suffix(l.file_name, '.parquet')
"""

DRIFT_GROUPS = _with("""
SELECT taxi_type, footer_schema, count(*) AS file_count,
    min(file_name) AS first_file, max(file_name) AS last_file
FROM disc d JOIN landing_files l USING (path, file_name)
GROUP BY 1, 2
""")

BRONZE_RULE_FAILURES_BY_FILE = _with(f"""
, rules(reason, n) AS (VALUES {RULE_LIST}),
b AS (
    SELECT taxi_type, _source_file, list_filter([
        CASE WHEN total_amount IS NULL THEN 'null_total_amount' END,
        CASE WHEN total_amount <= 0 THEN 'non_positive_total_amount' END,
        CASE WHEN passenger_count <= 0 THEN 'non_positive_passenger_count' END,
        CASE WHEN pickup_datetime IS NULL THEN 'null_pickup_datetime' END,
        CASE WHEN dropoff_datetime IS NULL THEN 'null_dropoff_datetime' END,
        CASE WHEN dropoff_datetime <= pickup_datetime THEN 'non_positive_trip_duration' END,
        CASE WHEN epoch_us(dropoff_datetime) // 1000000 - epoch_us(pickup_datetime) // 1000000
                  > 24 * 3600 THEN 'trip_duration_too_long' END,
        CASE WHEN pickup_datetime < TIMESTAMP '2023-01-01' THEN 'pickup_before_range' END,
        CASE WHEN pickup_datetime >= TIMESTAMP '2023-06-01' THEN 'pickup_after_range' END
    ], lambda x: x IS NOT NULL) AS f
    FROM bronze
)
SELECT b.taxi_type, b._source_file, r.reason, count(*) AS rows,
    count(*) FILTER (WHERE list_contains(b.f, r.reason)) AS failed
FROM b, rules r GROUP BY 1, 2, 3
""")

LATE_ROWS_BY_FILE = _with("""
, f AS (
    SELECT d.taxi_type, d.file_name,
        CAST(d.file_name[length(d.file_prefix) + 1:length(d.file_name) - 8] || '-01' AS DATE) AS m0
    FROM disc d
),
b AS (
    SELECT b.taxi_type, b._source_file, strftime(b.pickup_datetime, '%Y-%m') AS mes,
        strftime(f.m0, '%Y-%m') AS cur, strftime(f.m0 - INTERVAL 1 MONTH, '%Y-%m') AS prev,
        strftime(f.m0 + INTERVAL 1 MONTH, '%Y-%m') AS nxt
    FROM bronze b JOIN f ON b.taxi_type = f.taxi_type AND b._source_file = f.file_name
)
SELECT taxi_type, _source_file, count(*) AS rows,
    count(*) FILTER (WHERE mes = cur) AS in_month,
    count(*) FILTER (WHERE mes = prev) AS prev_month,
    count(*) FILTER (WHERE mes = nxt) AS next_month,
    count(*) FILTER (WHERE mes IS NOT NULL AND mes NOT IN (cur, prev, nxt)) AS other_month,
    count(*) FILTER (WHERE mes IS NULL) AS null_pickup
FROM b GROUP BY 1, 2
""")

LANDING_LAG = _with("""
SELECT d.taxi_type, d.file_name, d.file_name[length(d.file_prefix) + 1:length(d.file_name) - 8]
        AS period, l.modified_at,
    CAST(floor((epoch(l.modified_at) - epoch(CAST(CAST(d.file_name[length(d.file_prefix) + 1:
        length(d.file_name) - 8] || '-01' AS DATE) + INTERVAL 1 MONTH AS TIMESTAMP))) / 86400)
        AS INTEGER) AS lag_days
FROM disc d JOIN landing_files l USING (path)
ORDER BY 1, 3
""")

RUN_ALL_STAGES = _with("""
SELECT 'bronze_yellow' AS object, count(*) AS rows FROM bronze WHERE taxi_type = 'yellow'
UNION ALL SELECT 'bronze_green', count(*) FROM bronze WHERE taxi_type = 'green'
UNION ALL SELECT 'silver_curated', count(*) FROM curated
UNION ALL SELECT 'silver_quarantine', count(*) FROM quarantine
UNION ALL SELECT 'yellow_trips_view', count(*) FROM curated WHERE taxi_type = 'yellow'
""")

RERUN_MONTH_PARTITION = SILVER_PARTITION_COUNTS

REPROCESS_QUARANTINE = _with(f"""
, relab AS (
    SELECT {KEY}, list_filter([
        CASE WHEN total_amount IS NULL THEN 'a' END,
        CASE WHEN total_amount <= 0 THEN 'b' END,
        CASE WHEN passenger_count <= 0 THEN 'c' END,
        CASE WHEN pickup_datetime IS NULL THEN 'd' END,
        CASE WHEN dropoff_datetime IS NULL THEN 'e' END,
        CASE WHEN dropoff_datetime <= pickup_datetime THEN 'f' END,
        CASE WHEN epoch_us(dropoff_datetime) // 1000000 - epoch_us(pickup_datetime) // 1000000
                  > 48 * 3600 THEN 'g' END,
        CASE WHEN pickup_datetime < TIMESTAMP '2023-01-01' THEN 'h' END,
        CASE WHEN pickup_datetime >= TIMESTAMP '2023-07-01' THEN 'i' END
    ], lambda x: x IS NOT NULL) AS f
    FROM quarantine
)
SELECT {KEY}, CAST(year(pickup_datetime) AS INTEGER) AS pickup_year,
    CAST(month(pickup_datetime) AS INTEGER) AS pickup_month
FROM relab WHERE len(f) = 0
""")

SILVER_MERGED_STATE = _with(f"""
SELECT {KEY}, dq_status,
    CASE WHEN dq_status = 'FAIL' THEN array_to_string(dq_failures, ',') END AS dq_failures
FROM lab
""")

LABEL_CUSTOM_THRESHOLDS = _with(f"""
SELECT {KEY}, f AS dq_failures, CASE WHEN len(f) = 0 THEN 'PASS' ELSE 'FAIL' END AS dq_status
FROM (
    SELECT *, list_filter([
        CASE WHEN total_amount IS NULL THEN 'null_total_amount' END,
        CASE WHEN total_amount <= 0 THEN 'non_positive_total_amount' END,
        CASE WHEN passenger_count <= 0 THEN 'non_positive_passenger_count' END,
        CASE WHEN pickup_datetime IS NULL THEN 'null_pickup_datetime' END,
        CASE WHEN dropoff_datetime IS NULL THEN 'null_dropoff_datetime' END,
        CASE WHEN dropoff_datetime <= pickup_datetime THEN 'non_positive_trip_duration' END,
        CASE WHEN epoch_us(dropoff_datetime) // 1000000 - epoch_us(pickup_datetime) // 1000000
                  > 3 * 3600 THEN 'trip_duration_too_long' END,
        CASE WHEN pickup_datetime < TIMESTAMP '2023-02-01' THEN 'pickup_before_range' END,
        CASE WHEN pickup_datetime >= TIMESTAMP '2023-05-01' THEN 'pickup_after_range' END,
        CASE WHEN isnan(total_amount) THEN 'nan_total_amount' END
    ], lambda x: x IS NOT NULL) AS f
    FROM dedup
)
""")

RULE_FAILURE_RATE_BY_VENDOR = _with(f"""
, rules(reason, n) AS (VALUES {RULE_LIST})
SELECT l.taxi_type, l.VendorID, r.reason, count(*) AS checked,
    count(*) FILTER (WHERE list_contains(l.dq_failures, r.reason)) AS failed,
    (count(*) FILTER (WHERE list_contains(l.dq_failures, r.reason))) / count(*) AS rate
FROM lab l, rules r GROUP BY 1, 2, 3
""")

TRIP_DURATION_BY_MONTH = _with("""
, d AS (
    SELECT *, epoch_us(dropoff_datetime) // 1000000 - epoch_us(pickup_datetime) // 1000000 AS s
    FROM curated
)
SELECT taxi_type, pickup_year, pickup_month, count(*) AS trips,
    sign(sum(s)) * ((abs(CAST(sum(s) AS HUGEINT)) * 200 + 60 * count(*)) // (120 * count(*))) / 100.0
        AS mean_minutes,
    max(s) / 60.0 AS max_minutes
FROM d GROUP BY 1, 2, 3
""")

# Rows per source and landed file of a full bronze build.
BRONZE_ROWS_PER_FILE = PIPELINE + """
SELECT taxi_type, _source_file, count(*) AS rows FROM bronze GROUP BY 1, 2
"""


def exact_total(amount: str, over: str = "") -> str:
    """SQL of the exact sum of amounts: 0 without any, NaN with a NaN among them."""
    cents = f"CASE WHEN isfinite({amount}) THEN CAST(round({amount} * 100) AS HUGEINT) END"
    return f"CASE WHEN bool_or(isnan({amount})) {over} THEN 'NaN'::DOUBLE ELSE coalesce(sum({cents}) {over}, 0) / 100.0 END"


GOLD_DAILY_TRIPS = _with(f"""
, calendar AS (
    SELECT taxi_type, CAST(d AS DATE) AS pickup_date
    FROM source_config, generate_series(DATE '2023-01-01', DATE '2023-05-31', INTERVAL 1 DAY) t(d)
)
SELECT c.taxi_type, c.pickup_date,
    (SELECT count(*) FROM curated t WHERE t.taxi_type = c.taxi_type AND CAST(pickup_datetime AS DATE) = c.pickup_date) AS trips,
    (SELECT {exact_total('total_amount')} FROM curated t
     WHERE t.taxi_type = c.taxi_type AND CAST(pickup_datetime AS DATE) = c.pickup_date) AS revenue,
    (SELECT {exact_total('total_amount')} FROM curated t
     WHERE t.taxi_type = c.taxi_type AND CAST(pickup_datetime AS DATE) BETWEEN c.pickup_date - 6 AND c.pickup_date) AS revenue_7d,
    CASE WHEN c.pickup_date >= DATE '2023-01-08' THEN (SELECT count(*) FROM curated t
     WHERE t.taxi_type = c.taxi_type AND CAST(pickup_datetime AS DATE) = c.pickup_date - 7) END AS trips_week_before
FROM calendar c
""")

VALUE_DRIFT_BY_MONTH = _with("""
, vals AS (
    SELECT taxi_type, CAST(month(pickup_datetime) AS INTEGER) AS m, u.measure, u.v
    FROM dedup, LATERAL (VALUES ('total_amount', total_amount), ('passenger_count', CAST(passenger_count AS DOUBLE)),
        ('duration_seconds', CAST(epoch_us(dropoff_datetime) - epoch_us(pickup_datetime) AS DOUBLE))) u(measure, v)
    WHERE pickup_datetime >= TIMESTAMP '2023-01-01' AND pickup_datetime < TIMESTAMP '2023-06-01' AND u.v IS NOT NULL AND NOT isnan(u.v)
),
pair AS (
    SELECT taxi_type, measure, m, v, 1 AS now FROM vals UNION ALL SELECT taxi_type, measure, m + 1, v, 0 FROM vals
),
run AS (
    SELECT taxi_type, measure, m,
        sum(now) OVER upto / sum(now) OVER whole AS f_now, sum(1 - now) OVER upto / sum(1 - now) OVER whole AS f_before,
        sum(now) OVER whole AS n_now, sum(1 - now) OVER whole AS n_before
    FROM pair
    WINDOW whole AS (PARTITION BY taxi_type, measure, m),
        upto AS (PARTITION BY taxi_type, measure, m ORDER BY v RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT taxi_type, measure, '2023-0' || m AS month, any_value(n_now), any_value(n_before), max(abs(f_now - f_before))
FROM run WHERE n_now > 0 AND n_before > 0 GROUP BY ALL
""")


def _charges(*names: str) -> str:
    return " + ".join(f"coalesce({n}, 0)" for n in names)


_COMMON_CHARGES = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "congestion_surcharge")
UNEXPLAINED_TOTALS = _with(f"""
, charged AS (
    SELECT 'yellow' AS taxi_type, landing_path, total_amount, {_charges(*_COMMON_CHARGES, 'airport_fee')} AS charges_sum FROM y_raw
    UNION ALL
    SELECT 'green', landing_path, total_amount, {_charges(*_COMMON_CHARGES, 'ehail_fee')} FROM g_raw
)
SELECT *, total_amount - charges_sum AS difference FROM charged WHERE abs(total_amount - charges_sum) > 0.005
""")

DETAIL_COLUMNS = ("PULocationID", "DOLocationID", "trip_distance", "RatecodeID", "store_and_fwd_flag", "payment_type", "fare_amount",
                  "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "congestion_surcharge", "airport_fee")
_WHOLE = "CASE WHEN isfinite(CAST({0} AS DOUBLE)) THEN TRY_CAST(trunc(CAST({0} AS DOUBLE)) AS INTEGER) END AS {0}"


def _details_of(source: str, pickup: str, dropoff: str, airport_fee: str) -> str:
    listed = ", ".join(_WHOLE.format(c) if c in ("RatecodeID", "payment_type") else f"{airport_fee} AS {c}" if c == "airport_fee" else c
                       for c in DETAIL_COLUMNS)
    return f"""SELECT '{source}' AS taxi_type, TRY_CAST(VendorID AS INTEGER) AS VendorID, {pickup} AS pickup_datetime, {dropoff} AS dropoff_datetime,
        {_WHOLE.format('passenger_count')}, CAST(total_amount AS DOUBLE) AS total_amount, landing_path, {listed} FROM {source[0]}_raw"""


def _time(text: str) -> str:
    return f"CASE WHEN regexp_matches({text}, '{TS_TEXT}') THEN TRY_CAST(replace({text}, 'T', ' ') AS TIMESTAMP) END"


TRIP_DETAILS = PIPELINE + f"""
, detailed AS (
    {_details_of('yellow', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'airport_fee')}
    UNION ALL
    {_details_of('green', _time('pu_txt'), _time('do_txt'), 'NULL')}
),
ranked AS (
    SELECT d.*, row_number() OVER (PARTITION BY {KEY} ORDER BY l.modified_at DESC, l.path DESC,
        {', '.join(f'd.{c} DESC NULLS LAST' for c in DETAIL_COLUMNS)}) AS place
    FROM detailed d JOIN landing_files l ON l.path = d.landing_path
),
details AS (
    SELECT {KEY}, {', '.join(DETAIL_COLUMNS)}, regexp_extract(landing_path, '[^/]*$') AS _source_file
    FROM ranked r WHERE place = 1 AND EXISTS (SELECT 1 FROM curated c WHERE {' AND '.join(f'c.{k} IS NOT DISTINCT FROM r.{k}' for k in KEY.split(', '))})
)
"""
SILVER_TRIP_DETAILS = TRIP_DETAILS + "SELECT * FROM details"

GOLD_ZONE_BALANCE = TRIP_DETAILS + """
, moves AS (
    SELECT taxi_type, PULocationID AS zone_id, date_trunc('hour', pickup_datetime) AS hour_start, 1 AS leaves FROM details
    UNION ALL SELECT taxi_type, DOLocationID, date_trunc('hour', dropoff_datetime), 0 FROM details
)
SELECT taxi_type, zone_id, hour_start, sum(leaves) AS departures, sum(1 - leaves) AS arrivals,
    sum(sum(1 - 2 * leaves)) OVER (PARTITION BY taxi_type, zone_id ORDER BY hour_start) AS balance
FROM moves GROUP BY taxi_type, zone_id, hour_start
"""

ROUTE_AMOUNT_OUTLIERS = TRIP_DETAILS + f"""
, routes AS (
    SELECT *, count(*) OVER route AS route_trips, median(total_amount) OVER route AS route_median
    FROM details WHERE NOT isnan(total_amount) WINDOW route AS (PARTITION BY taxi_type, PULocationID, DOLocationID)
)
SELECT {KEY}, PULocationID, DOLocationID, route_trips, route_median FROM routes WHERE total_amount > 5 * route_median
"""

REVENUE_RESTATEMENTS = _with(f"""
, landed AS (
    SELECT c.*, l.path, l.modified_at,
        row_number() OVER (PARTITION BY {', '.join(f'c.{k}' for k in KEY.split(', '))} ORDER BY l.modified_at, l.path) AS place
    FROM curated c
    JOIN bronze b ON {' AND '.join(f'b.{k} IS NOT DISTINCT FROM c.{k}' for k in KEY.split(', '))}
    JOIN landing_files l ON l.path = b.landing_path
),
added AS (
    SELECT path, modified_at, taxi_type, pickup_year, pickup_month, count(*) AS trips_added,
        bool_or(isnan(total_amount)) AS odd, sum(CASE WHEN isfinite(total_amount) THEN CAST(round(total_amount * 100) AS HUGEINT) END) AS cents
    FROM landed WHERE place = 1 GROUP BY ALL
)
SELECT path, modified_at AS landed_at, taxi_type, pickup_year, pickup_month, trips_added,
    CASE WHEN bool_or(odd) OVER earlier THEN 'NaN'::DOUBLE ELSE coalesce(sum(cents) OVER earlier, 0) / 100.0 END AS revenue_before,
    CASE WHEN bool_or(odd) OVER so_far THEN 'NaN'::DOUBLE ELSE sum(cents) OVER so_far / 100.0 END AS revenue_after
FROM added
WINDOW so_far AS (PARTITION BY taxi_type, pickup_year, pickup_month ORDER BY modified_at, path ROWS UNBOUNDED PRECEDING),
    earlier AS (PARTITION BY taxi_type, pickup_year, pickup_month ORDER BY modified_at, path ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
""")

_KNOWN_FORM = """regexp_replace(regexp_replace({0}, '^([0-9]{{2}})/([0-9]{{2}})/([0-9]{{4}}) ([0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})$', '\\3-\\1-\\2 \\4'),
        '^([0-9]{{4}}-.*[0-9]) E[SD]T$', '\\1')"""
# The whole job again, with green times in the further known forms.
_REPAIRED = PIPELINE.replace("AS pu_txt", "AS pu_raw").replace("AS do_txt", "AS do_raw").replace(
    "FROM g_raw", f"FROM (SELECT *, {_KNOWN_FORM.format('pu_raw')} AS pu_txt, {_KNOWN_FORM.format('do_raw')} AS do_txt FROM g_raw)")
REPAIR_REJECTED_TIMES = f"""
WITH before AS ({PIPELINE} SELECT {KEY}, dq_status, CASE WHEN dq_status = 'FAIL' THEN array_to_string(dq_failures, ',') END AS dq_failures FROM lab),
after AS ({_REPAIRED} SELECT {KEY}, dq_status, CASE WHEN dq_status = 'FAIL' THEN array_to_string(dq_failures, ',') END AS dq_failures FROM lab)
SELECT {KEY}, 'removed' AS change, dq_status, dq_failures FROM (FROM before EXCEPT FROM after)
UNION ALL
SELECT {KEY}, 'added', dq_status, dq_failures FROM (FROM after EXCEPT FROM before)
"""

_TRIP_TYPES = (("VendorID", "int"), ("passenger_count", "int"), ("total_amount", "double"))
_KEY_TYPES = (("VendorID", "int"), ("pickup_datetime", "timestamp"), ("dropoff_datetime", "timestamp"),
              ("passenger_count", "int"), ("total_amount", "double"), ("taxi_type", "string"))


def _described(schema: str, name: str, kind: str, rows: str, columns: tuple) -> str:
    """SQL of the data dictionary of one object."""
    return " UNION ALL ".join(
        f"SELECT '{schema}' AS schema_name, '{name}' AS object_name, '{kind}' AS object_type, {i} AS position, '{c}' AS column_name, "
        f"'{t}' AS data_type, count(*) AS row_count, count(*) - count({c}) AS null_count FROM ({rows})"
        for i, (c, t) in enumerate(columns, 1))


def _bronze_described(source: str, prefix: str) -> str:
    times = ((f"{prefix}_pickup_datetime", "timestamp"), (f"{prefix}_dropoff_datetime", "timestamp"))
    rows = (f"SELECT *, pickup_datetime AS {prefix}_pickup_datetime, dropoff_datetime AS {prefix}_dropoff_datetime, now() AS _ingestion_ts "
            f"FROM bronze WHERE taxi_type = '{source}'")
    return _described("bronze", f"{source}_taxi_trips", "table", rows, (*_TRIP_TYPES, *times, ("_source_file", "string"), ("_ingestion_ts", "timestamp")))


PUBLISH_CATALOG = _with(" UNION ALL ".join((
    _bronze_described("yellow", "tpep"), _bronze_described("green", "lpep"),
    _described("silver", "taxi_trips", "table", "FROM curated", (*_KEY_TYPES, ("pickup_year", "int"), ("pickup_month", "int"))),
    _described("silver", "taxi_trips_quarantine", "table", "SELECT *, now() AS _quarantined_at FROM quarantine",
               (*_KEY_TYPES, ("dq_failures", "string"), ("dq_status", "string"), ("_quarantined_at", "timestamp"))),
    _described("silver", "yellow_taxi_trips", "view",
               "SELECT *, pickup_datetime AS tpep_pickup_datetime, dropoff_datetime AS tpep_dropoff_datetime FROM curated WHERE taxi_type = 'yellow'",
               (*_TRIP_TYPES, ("tpep_pickup_datetime", "timestamp"), ("tpep_dropoff_datetime", "timestamp"))),
)))
