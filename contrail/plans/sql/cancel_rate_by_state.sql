-- Reference result of cancel_rate_by_state, in DuckDB SQL over the raw tables.
WITH f AS (
  SELECT *,
    CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(FlightDate AS DATE) END AS d,
    CASE WHEN DepTime = floor(DepTime) AND ((DepTime >= 0 AND DepTime < 2400 AND DepTime % 100 < 60) OR DepTime = 2400) THEN CAST(floor(DepTime / 100) AS INTEGER) END AS dep_hour,
    CASE WHEN DepTime = floor(DepTime) AND ((DepTime >= 0 AND DepTime < 2400 AND DepTime % 100 < 60) OR DepTime = 2400) THEN CAST(DepTime % 100 AS INTEGER) END AS dep_minute,
    CASE WHEN Cancelled THEN 'cancelled' WHEN ArrDelayMinutes > 30 THEN 'delayed' ELSE 'on_time' END AS status
  FROM flight_records
),
spellings AS (
  SELECT code, city, state, count(*) AS n FROM (
    SELECT Origin AS code, OriginCityName AS city, OriginStateName AS state FROM flight_records
    UNION ALL
    SELECT Dest, DestCityName, DestStateName FROM flight_records) s
  WHERE code IS NOT NULL GROUP BY code, city, state
),
airports AS (
  SELECT code, city, state FROM (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY n DESC, city ASC NULLS LAST, state ASC NULLS LAST) AS r
    FROM spellings) x WHERE r = 1
),
r AS (
  SELECT a.state, CAST(count_if(f.Cancelled) AS BIGINT) AS cancelled, CAST(count(*) AS BIGINT) AS total
  FROM f LEFT JOIN airports a ON a.code = f.Origin GROUP BY a.state
)
SELECT state, cancelled, total, CASE WHEN CAST(total AS DOUBLE) > 0 THEN sign(CAST(100.0 * (cancelled) AS DOUBLE)) * floor((200.0 * abs(CAST(100.0 * (cancelled) AS DOUBLE)) + CAST(total AS DOUBLE)) / (2.0 * CAST(total AS DOUBLE))) / 100.0 END AS cancel_rate_pct
FROM r ORDER BY cancel_rate_pct DESC, state ASC NULLS LAST
