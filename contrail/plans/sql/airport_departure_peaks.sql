-- Reference result of airport_departure_peaks, in DuckDB SQL over the raw tables.
WITH f AS (
  SELECT *,
    CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(FlightDate AS DATE) END AS d,
    CASE WHEN DepTime = floor(DepTime) AND ((DepTime >= 0 AND DepTime < 2400 AND DepTime % 100 < 60) OR DepTime = 2400) THEN CAST(floor(DepTime / 100) AS INTEGER) END AS dep_hour,
    CASE WHEN DepTime = floor(DepTime) AND ((DepTime >= 0 AND DepTime < 2400 AND DepTime % 100 < 60) OR DepTime = 2400) THEN CAST(DepTime % 100 AS INTEGER) END AS dep_minute,
    CASE WHEN Cancelled THEN 'cancelled' WHEN ArrDelayMinutes > 30 THEN 'delayed' ELSE 'on_time' END AS status
  FROM flight_records
)
SELECT Origin AS airport, dep_hour AS hour, CAST(count(*) AS BIGINT) AS departures
FROM f WHERE dep_hour IS NOT NULL GROUP BY 1, 2 ORDER BY airport, hour
