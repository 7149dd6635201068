-- Reference result of moving_avg_dep_delay, in DuckDB SQL over the raw tables.
WITH f AS (
  SELECT *,
    CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(FlightDate AS DATE) END AS d,
    CASE WHEN DepTime = floor(DepTime) AND ((DepTime >= 0 AND DepTime < 2400 AND DepTime % 100 < 60) OR DepTime = 2400) THEN CAST(floor(DepTime / 100) AS INTEGER) END AS dep_hour,
    CASE WHEN DepTime = floor(DepTime) AND ((DepTime >= 0 AND DepTime < 2400 AND DepTime % 100 < 60) OR DepTime = 2400) THEN CAST(DepTime % 100 AS INTEGER) END AS dep_minute,
    CASE WHEN Cancelled THEN 'cancelled' WHEN ArrDelayMinutes > 30 THEN 'delayed' ELSE 'on_time' END AS status
  FROM flight_records
)
SELECT Origin AS airport, d AS flight_date, DepDelayMinutes AS dep_delay_minutes,
       CASE WHEN count(DepDelayMinutes) OVER w > 0 THEN CASE WHEN CAST(count(DepDelayMinutes) OVER w AS DOUBLE) > 0 THEN sign(CAST(sum(DepDelayMinutes) OVER w AS DOUBLE)) * floor((200.0 * abs(CAST(sum(DepDelayMinutes) OVER w AS DOUBLE)) + CAST(count(DepDelayMinutes) OVER w AS DOUBLE)) / (2.0 * CAST(count(DepDelayMinutes) OVER w AS DOUBLE))) / 100.0 END END
         AS moving_avg_dep_delay
FROM f WHERE d IS NOT NULL
WINDOW w AS (PARTITION BY Origin ORDER BY d, dep_hour NULLS LAST, dep_minute NULLS LAST,
             DepDelayMinutes NULLS LAST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
