-- Reference result of route_delay_ranking, in DuckDB SQL over the raw tables.
WITH f AS (
  SELECT *,
    CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(FlightDate AS DATE) END AS d,
    CASE WHEN DepTime = floor(DepTime) AND ((DepTime >= 0 AND DepTime < 2400 AND DepTime % 100 < 60) OR DepTime = 2400) THEN CAST(floor(DepTime / 100) AS INTEGER) END AS dep_hour,
    CASE WHEN DepTime = floor(DepTime) AND ((DepTime >= 0 AND DepTime < 2400 AND DepTime % 100 < 60) OR DepTime = 2400) THEN CAST(DepTime % 100 AS INTEGER) END AS dep_minute,
    CASE WHEN Cancelled THEN 'cancelled' WHEN ArrDelayMinutes > 30 THEN 'delayed' ELSE 'on_time' END AS status
  FROM flight_records
),
r AS (
  SELECT Origin AS origin, Dest AS dest, count(*) AS flights, sum(ArrDelayMinutes) AS s, count(ArrDelayMinutes) AS n,
         count_if(status = 'delayed') AS late
  FROM f GROUP BY 1, 2 HAVING count(*) >= 20
)
SELECT origin, dest, CAST(flights AS BIGINT) AS flights,
       CASE WHEN n > 0 THEN CASE WHEN CAST(n AS DOUBLE) > 0 THEN sign(CAST(s AS DOUBLE)) * floor((200.0 * abs(CAST(s AS DOUBLE)) + CAST(n AS DOUBLE)) / (2.0 * CAST(n AS DOUBLE))) / 100.0 END END AS avg_arr_delay, CASE WHEN CAST(flights AS DOUBLE) > 0 THEN sign(CAST(100.0 * (late) AS DOUBLE)) * floor((200.0 * abs(CAST(100.0 * (late) AS DOUBLE)) + CAST(flights AS DOUBLE)) / (2.0 * CAST(flights AS DOUBLE))) / 100.0 END AS delayed_pct
FROM r ORDER BY avg_arr_delay DESC NULLS LAST, origin, dest
