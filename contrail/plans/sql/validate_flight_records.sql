-- Reference result of validate_flight_records, in DuckDB SQL over the raw tables.
WITH r AS (
  SELECT FlightDate AS flight_date_text, IATA_Code_Marketing_Airline AS marketing_iata,
         Flight_Number_Marketing_Airline AS flight_number, Origin AS origin, ingested_at,
         [CASE WHEN NOT coalesce(regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(FlightDate AS DATE) IS NOT NULL, false) THEN 'bad_date' END,
          CASE WHEN DepTime IS NOT NULL AND NOT (DepTime = floor(DepTime) AND ((DepTime >= 0 AND DepTime < 2400 AND DepTime % 100 < 60) OR DepTime = 2400)) THEN 'bad_dep_time' END,
          CASE WHEN ArrTime IS NOT NULL AND NOT (ArrTime = floor(ArrTime) AND ((ArrTime >= 0 AND ArrTime < 2400 AND ArrTime % 100 < 60) OR ArrTime = 2400)) THEN 'bad_arr_time' END,
          CASE WHEN ActualElapsedTime < 0 THEN 'negative_elapsed' END,
          CASE WHEN Distance IS NULL THEN 'missing_distance' END] AS rules
  FROM flight_records
)
SELECT flight_date_text, marketing_iata, flight_number, origin, ingested_at, rule
FROM (SELECT *, unnest(rules) AS rule FROM r) x WHERE rule IS NOT NULL
