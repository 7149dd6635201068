-- Reference result of avg_dep_delay_by_quarter, in DuckDB SQL over the raw tables.
WITH f AS (
  SELECT *,
    CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(FlightDate AS DATE) END AS d,
    CASE WHEN DepTime = floor(DepTime) AND ((DepTime >= 0 AND DepTime < 2400 AND DepTime % 100 < 60) OR DepTime = 2400) THEN CAST(floor(DepTime / 100) AS INTEGER) END AS dep_hour,
    CASE WHEN DepTime = floor(DepTime) AND ((DepTime >= 0 AND DepTime < 2400 AND DepTime % 100 < 60) OR DepTime = 2400) THEN CAST(DepTime % 100 AS INTEGER) END AS dep_minute,
    CASE WHEN Cancelled THEN 'cancelled' WHEN ArrDelayMinutes > 30 THEN 'delayed' ELSE 'on_time' END AS status
  FROM flight_records
)
SELECT CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CASE WHEN CAST(count(DepDelayMinutes) AS DOUBLE) > 0 THEN sign(CAST(sum(DepDelayMinutes) AS DOUBLE)) * floor((200.0 * abs(CAST(sum(DepDelayMinutes) AS DOUBLE)) + CAST(count(DepDelayMinutes) AS DOUBLE)) / (2.0 * CAST(count(DepDelayMinutes) AS DOUBLE))) / 100.0 END AS avg_dep_delay_minutes,
       CAST(count(DepDelayMinutes) AS BIGINT) AS count_values
FROM f WHERE d IS NOT NULL
GROUP BY 1, 2 ORDER BY year, quarter
