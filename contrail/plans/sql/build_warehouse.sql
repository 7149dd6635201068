-- Reference result of build_warehouse, in DuckDB SQL over the raw tables.
WITH f AS (
  SELECT *,
    CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(FlightDate AS DATE) END AS d,
    CASE WHEN DepTime = floor(DepTime) AND ((DepTime >= 0 AND DepTime < 2400 AND DepTime % 100 < 60) OR DepTime = 2400) THEN CAST(floor(DepTime / 100) AS INTEGER) END AS dep_hour,
    CASE WHEN DepTime = floor(DepTime) AND ((DepTime >= 0 AND DepTime < 2400 AND DepTime % 100 < 60) OR DepTime = 2400) THEN CAST(DepTime % 100 AS INTEGER) END AS dep_minute,
    CASE WHEN Cancelled THEN 'cancelled' WHEN ArrDelayMinutes > 30 THEN 'delayed' ELSE 'on_time' END AS status
  FROM flight_records
),
times AS (
  SELECT CASE WHEN DepTime = floor(DepTime) AND ((DepTime >= 0 AND DepTime < 2400 AND DepTime % 100 < 60) OR DepTime = 2400) THEN CAST(floor(DepTime / 100) AS INTEGER) END AS h, CASE WHEN DepTime = floor(DepTime) AND ((DepTime >= 0 AND DepTime < 2400 AND DepTime % 100 < 60) OR DepTime = 2400) THEN CAST(DepTime % 100 AS INTEGER) END AS m FROM flight_records
  UNION
  SELECT CASE WHEN ArrTime = floor(ArrTime) AND ((ArrTime >= 0 AND ArrTime < 2400 AND ArrTime % 100 < 60) OR ArrTime = 2400) THEN CAST(floor(ArrTime / 100) AS INTEGER) END, CASE WHEN ArrTime = floor(ArrTime) AND ((ArrTime >= 0 AND ArrTime < 2400 AND ArrTime % 100 < 60) OR ArrTime = 2400) THEN CAST(ArrTime % 100 AS INTEGER) END FROM flight_records
)
SELECT 'dim_airport' AS table_name, CAST((SELECT count(*) FROM (SELECT Origin AS c FROM flight_records UNION SELECT Dest FROM flight_records) x WHERE c IS NOT NULL) AS BIGINT) AS row_count
UNION ALL SELECT 'dim_marketing_airline', CAST(count(DISTINCT IATA_Code_Marketing_Airline) AS BIGINT) FROM flight_records
UNION ALL SELECT 'dim_operating_airline', CAST(count(DISTINCT IATA_Code_Operating_Airline) AS BIGINT) FROM flight_records
UNION ALL SELECT 'dim_date', CAST(count(DISTINCT d) AS BIGINT) FROM f
UNION ALL SELECT 'dim_time', CAST(count(*) AS BIGINT) FROM times WHERE h IS NOT NULL
UNION ALL SELECT 'fact_flight', CAST(count(*) AS BIGINT) FROM flight_records
