-- Reference result of status_distribution, in DuckDB SQL over the raw tables.
WITH f AS (
  SELECT *,
    CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(FlightDate AS DATE) END AS d,
    CASE WHEN DepTime = floor(DepTime) AND ((DepTime >= 0 AND DepTime < 2400 AND DepTime % 100 < 60) OR DepTime = 2400) THEN CAST(floor(DepTime / 100) AS INTEGER) END AS dep_hour,
    CASE WHEN DepTime = floor(DepTime) AND ((DepTime >= 0 AND DepTime < 2400 AND DepTime % 100 < 60) OR DepTime = 2400) THEN CAST(DepTime % 100 AS INTEGER) END AS dep_minute,
    CASE WHEN Cancelled THEN 'cancelled' WHEN ArrDelayMinutes > 30 THEN 'delayed' ELSE 'on_time' END AS status
  FROM flight_records
),
s AS (SELECT status, count(*) AS c FROM f GROUP BY status)
SELECT status, CAST(c AS BIGINT) AS flights_count, CASE WHEN CAST(sum(c) OVER () AS DOUBLE) > 0 THEN sign(CAST(100.0 * (c) AS DOUBLE)) * floor((200.0 * abs(CAST(100.0 * (c) AS DOUBLE)) + CAST(sum(c) OVER () AS DOUBLE)) / (2.0 * CAST(sum(c) OVER () AS DOUBLE))) / 100.0 END AS pct
FROM s ORDER BY flights_count DESC, status
