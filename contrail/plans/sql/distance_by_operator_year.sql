-- Reference result of distance_by_operator_year, in DuckDB SQL over the raw tables.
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
)
SELECT CAST(year(f.d) AS INTEGER) AS year,
       CASE WHEN f.IATA_Code_Operating_Airline IS NOT NULL THEN md5(concat_ws('|', 'operating_airline', f.IATA_Code_Operating_Airline)) END AS operating_airline_id,
       f.IATA_Code_Operating_Airline AS iata_code, n.airline_name, sum(f.Distance) AS total_distance
FROM f LEFT JOIN names n ON n.Code = f.IATA_Code_Operating_Airline
WHERE f.d IS NOT NULL AND f.IATA_Code_Operating_Airline IS NOT NULL
GROUP BY 1, 2, 3, 4
ORDER BY year, airline_name NULLS LAST, iata_code
