-- Reference result of index_categories, in DuckDB SQL over the raw tables.
WITH fr AS (
  SELECT *,
    CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(FlightDate AS DATE) END AS d,
    CASE WHEN DepTime = floor(DepTime) AND ((DepTime >= 0 AND DepTime < 2400 AND DepTime % 100 < 60) OR DepTime = 2400) THEN CAST(floor(DepTime / 100) AS INTEGER) END AS dh, CASE WHEN ArrTime = floor(ArrTime) AND ((ArrTime >= 0 AND ArrTime < 2400 AND ArrTime % 100 < 60) OR ArrTime = 2400) THEN CAST(floor(ArrTime / 100) AS INTEGER) END AS ah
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
t AS (
  SELECT CASE WHEN fr.dh >= 5 AND fr.dh < 12 THEN 'morning' WHEN fr.dh >= 12 AND fr.dh < 17 THEN 'afternoon'
              WHEN fr.dh >= 17 AND fr.dh < 21 THEN 'evening' ELSE 'night' END AS dep_period_of_day,
         fr.Origin AS origin_airport_code, o.state AS origin_state, 'USA' AS origin_country,
         fr.Dest AS dest_airport_code, t2.state AS dest_state, 'USA' AS dest_country,
         fr.IATA_Code_Marketing_Airline AS marketing_iata, fr.IATA_Code_Operating_Airline AS operating_iata
  FROM fr JOIN airports o ON o.code = fr.Origin JOIN airports t2 ON t2.code = fr.Dest
  WHERE fr.dh IS NOT NULL AND fr.ah IS NOT NULL AND fr.DepDelayMinutes IS NOT NULL AND fr.ArrDelayMinutes IS NOT NULL
    AND fr.CRSElapsedTime IS NOT NULL AND fr.ActualElapsedTime IS NOT NULL AND fr.Distance IS NOT NULL
    AND fr.DepDelayMinutes > -60 AND fr.DepDelayMinutes < 300 AND fr.d IS NOT NULL
    AND o.state IS NOT NULL AND t2.state IS NOT NULL
    AND fr.IATA_Code_Marketing_Airline IS NOT NULL AND fr.IATA_Code_Operating_Airline IS NOT NULL
),
v AS (
  SELECT 'dep_period_of_day' AS column_name, dep_period_of_day AS category FROM t
  UNION ALL SELECT 'origin_airport_code' AS column_name, origin_airport_code AS category FROM t
  UNION ALL SELECT 'origin_state' AS column_name, origin_state AS category FROM t
  UNION ALL SELECT 'origin_country' AS column_name, origin_country AS category FROM t
  UNION ALL SELECT 'dest_airport_code' AS column_name, dest_airport_code AS category FROM t
  UNION ALL SELECT 'dest_state' AS column_name, dest_state AS category FROM t
  UNION ALL SELECT 'dest_country' AS column_name, dest_country AS category FROM t
  UNION ALL SELECT 'marketing_iata' AS column_name, marketing_iata AS category FROM t
  UNION ALL SELECT 'operating_iata' AS column_name, operating_iata AS category FROM t
),
c AS (SELECT column_name, category, count(*) AS frequency FROM v GROUP BY 1, 2)
SELECT column_name, category, CAST(frequency AS BIGINT) AS frequency,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, category) - 1 AS INTEGER) AS index
FROM c
UNION ALL
SELECT column_name, CAST(NULL AS VARCHAR), CAST(0 AS BIGINT), CAST(count(*) AS INTEGER) FROM c GROUP BY column_name
