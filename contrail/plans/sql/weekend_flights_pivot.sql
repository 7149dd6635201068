-- Reference result of weekend_flights_pivot, in DuckDB SQL over the raw tables.
WITH f AS (
  SELECT *,
    CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(FlightDate AS DATE) END AS d,
    CASE WHEN DepTime = floor(DepTime) AND ((DepTime >= 0 AND DepTime < 2400 AND DepTime % 100 < 60) OR DepTime = 2400) THEN CAST(floor(DepTime / 100) AS INTEGER) END AS dep_hour,
    CASE WHEN DepTime = floor(DepTime) AND ((DepTime >= 0 AND DepTime < 2400 AND DepTime % 100 < 60) OR DepTime = 2400) THEN CAST(DepTime % 100 AS INTEGER) END AS dep_minute,
    CASE WHEN Cancelled THEN 'cancelled' WHEN ArrDelayMinutes > 30 THEN 'delayed' ELSE 'on_time' END AS status
  FROM flight_records
),
names AS (
  SELECT Code, min(Description) AS airline_name FROM carriers WHERE Code IS NOT NULL GROUP BY Code
),
w AS (
  SELECT n.airline_name, CAST(year(f.d) AS INTEGER) AS year, CAST(month(f.d) AS INTEGER) AS month
  FROM f LEFT JOIN names n ON n.Code = f.IATA_Code_Operating_Airline
  WHERE f.d IS NOT NULL AND isodow(f.d) IN (6, 7)
)
SELECT airline_name, year,
       CAST(nullif(count_if(month = 1), 0) AS BIGINT) AS "1",
       CAST(nullif(count_if(month = 2), 0) AS BIGINT) AS "2",
       CAST(nullif(count_if(month = 3), 0) AS BIGINT) AS "3",
       CAST(nullif(count_if(month = 4), 0) AS BIGINT) AS "4",
       CAST(nullif(count_if(month = 5), 0) AS BIGINT) AS "5",
       CAST(nullif(count_if(month = 6), 0) AS BIGINT) AS "6",
       CAST(nullif(count_if(month = 7), 0) AS BIGINT) AS "7",
       CAST(nullif(count_if(month = 8), 0) AS BIGINT) AS "8",
       CAST(nullif(count_if(month = 9), 0) AS BIGINT) AS "9",
       CAST(nullif(count_if(month = 10), 0) AS BIGINT) AS "10",
       CAST(nullif(count_if(month = 11), 0) AS BIGINT) AS "11",
       CAST(nullif(count_if(month = 12), 0) AS BIGINT) AS "12"
FROM w GROUP BY airline_name, year
ORDER BY year, airline_name NULLS LAST
