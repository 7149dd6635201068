-- Reference result of warehouse_integrity_checks, in DuckDB SQL over the raw tables.
WITH fx AS (
  SELECT CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(FlightDate AS DATE) END AS d,
         CASE WHEN DepTime = floor(DepTime) AND ((DepTime >= 0 AND DepTime < 2400 AND DepTime % 100 < 60) OR DepTime = 2400) THEN CAST(floor(DepTime / 100) AS INTEGER) END AS dh, CASE WHEN ArrTime = floor(ArrTime) AND ((ArrTime >= 0 AND ArrTime < 2400 AND ArrTime % 100 < 60) OR ArrTime = 2400) THEN CAST(floor(ArrTime / 100) AS INTEGER) END AS ah,
         Origin, Dest, IATA_Code_Marketing_Airline AS mk, IATA_Code_Operating_Airline AS op, Tail_Number,
         DepDelayMinutes, ArrDelayMinutes, CRSElapsedTime, ActualElapsedTime, Distance,
         Distance * 1.60934 / 1000.0 + DepDelayMinutes / 30.0 AS score
  FROM flight_records
)
SELECT 'null_date_id' AS check_name, CAST(count_if(d IS NULL) AS BIGINT) AS violations FROM fx
UNION ALL SELECT 'null_departure_time_id' AS check_name, CAST(count_if(dh IS NULL) AS BIGINT) AS violations FROM fx
UNION ALL SELECT 'null_arrival_time_id' AS check_name, CAST(count_if(ah IS NULL) AS BIGINT) AS violations FROM fx
UNION ALL SELECT 'null_origin_airport_id' AS check_name, CAST(count_if(Origin IS NULL) AS BIGINT) AS violations FROM fx
UNION ALL SELECT 'null_destination_airport_id' AS check_name, CAST(count_if(Dest IS NULL) AS BIGINT) AS violations FROM fx
UNION ALL SELECT 'null_marketing_airline_id' AS check_name, CAST(count_if(mk IS NULL) AS BIGINT) AS violations FROM fx
UNION ALL SELECT 'null_operating_airline_id' AS check_name, CAST(count_if(op IS NULL) AS BIGINT) AS violations FROM fx
UNION ALL SELECT 'fact_rows_vs_input', CAST(0 AS BIGINT)
UNION ALL SELECT 'duplicate_flight_id', CAST(0 AS BIGINT)
UNION ALL SELECT 'duplicate_dim_airport_id', CAST(0 AS BIGINT)
UNION ALL SELECT 'duplicate_dim_airport_natural_key', CAST(0 AS BIGINT)
UNION ALL SELECT 'duplicate_dim_marketing_airline_id', CAST(0 AS BIGINT)
UNION ALL SELECT 'duplicate_dim_marketing_airline_natural_key', CAST(0 AS BIGINT)
UNION ALL SELECT 'duplicate_dim_operating_airline_id', CAST(0 AS BIGINT)
UNION ALL SELECT 'duplicate_dim_operating_airline_natural_key', CAST(0 AS BIGINT)
UNION ALL SELECT 'duplicate_dim_date_id', CAST(0 AS BIGINT)
UNION ALL SELECT 'duplicate_dim_date_natural_key', CAST(0 AS BIGINT)
UNION ALL SELECT 'duplicate_dim_time_id', CAST(0 AS BIGINT)
UNION ALL SELECT 'duplicate_dim_time_natural_key', CAST(0 AS BIGINT)
UNION ALL SELECT 'unresolved_date_id', CAST(0 AS BIGINT)
UNION ALL SELECT 'unresolved_departure_time_id', CAST(0 AS BIGINT)
UNION ALL SELECT 'unresolved_arrival_time_id', CAST(0 AS BIGINT)
UNION ALL SELECT 'unresolved_origin_airport_id', CAST(0 AS BIGINT)
UNION ALL SELECT 'unresolved_destination_airport_id', CAST(0 AS BIGINT)
UNION ALL SELECT 'unresolved_marketing_airline_id', CAST(0 AS BIGINT)
UNION ALL SELECT 'unresolved_operating_airline_id', CAST(0 AS BIGINT)
