-- Reference result of moving_avg_dep_delay_days, in DuckDB SQL over the raw tables.
WITH f AS (
  SELECT *,
    CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(FlightDate AS DATE) END AS d,
    CASE WHEN DepTime = floor(DepTime) AND ((DepTime >= 0 AND DepTime < 2400 AND DepTime % 100 < 60) OR DepTime = 2400) THEN CAST(floor(DepTime / 100) AS INTEGER) END AS dep_hour,
    CASE WHEN DepTime = floor(DepTime) AND ((DepTime >= 0 AND DepTime < 2400 AND DepTime % 100 < 60) OR DepTime = 2400) THEN CAST(DepTime % 100 AS INTEGER) END AS dep_minute,
    CASE WHEN Cancelled THEN 'cancelled' WHEN ArrDelayMinutes > 30 THEN 'delayed' ELSE 'on_time' END AS status
  FROM flight_records
),
daily AS (
  SELECT Origin AS airport, d AS flight_date, sum(DepDelayMinutes) AS s, count(DepDelayMinutes) AS n
  FROM f WHERE d IS NOT NULL GROUP BY 1, 2
),
win AS (
  SELECT a.airport, a.flight_date, sum(b.s) AS s, sum(b.n) AS n
  FROM daily a JOIN daily b ON a.airport = b.airport
   AND b.flight_date BETWEEN a.flight_date - INTERVAL 6 DAY AND a.flight_date
  GROUP BY 1, 2
)
SELECT airport, flight_date, CASE WHEN n > 0 THEN CASE WHEN CAST(n AS DOUBLE) > 0 THEN sign(CAST(s AS DOUBLE)) * floor((200.0 * abs(CAST(s AS DOUBLE)) + CAST(n AS DOUBLE)) / (2.0 * CAST(n AS DOUBLE))) / 100.0 END END AS moving_avg_dep_delay FROM win
