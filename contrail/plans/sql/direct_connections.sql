-- Reference result of direct_connections, in DuckDB SQL over the raw tables.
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
)
SELECT coalesce(da.city, f.Dest) AS dest_city, CAST(count(*) AS BIGINT) AS flight_count,
       CAST(count(DISTINCT f.Dest) AS BIGINT) AS distinct_destination_airports
FROM f JOIN airports oa ON oa.code = f.Origin
LEFT JOIN airports da ON da.code = f.Dest
WHERE (contains(lower(oa.city), 'atlanta') OR oa.code = 'ATL') AND year(f.d) = 2022
GROUP BY 1
ORDER BY flight_count DESC, dest_city
