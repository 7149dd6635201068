-- Reference result of ingest_flight_records, in DuckDB SQL over the raw tables.
SELECT
  CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(FlightDate AS DATE) END AS flight_date,
  Origin AS origin, Dest AS dest, IATA_Code_Marketing_Airline AS marketing_iata,
  IATA_Code_Operating_Airline AS operating_iata, Flight_Number_Marketing_Airline AS flight_number,
  Tail_Number AS tail_number, Cancelled AS cancelled, DepDelayMinutes AS dep_delay_minutes,
  ArrDelayMinutes AS arr_delay_minutes, Distance AS distance,
  CASE WHEN DepTime = floor(DepTime) AND ((DepTime >= 0 AND DepTime < 2400 AND DepTime % 100 < 60) OR DepTime = 2400) THEN CAST(floor(DepTime / 100) AS INTEGER) END AS dep_hour, CASE WHEN DepTime = floor(DepTime) AND ((DepTime >= 0 AND DepTime < 2400 AND DepTime % 100 < 60) OR DepTime = 2400) THEN CAST(DepTime % 100 AS INTEGER) END AS dep_minute,
  CASE WHEN ArrTime = floor(ArrTime) AND ((ArrTime >= 0 AND ArrTime < 2400 AND ArrTime % 100 < 60) OR ArrTime = 2400) THEN CAST(floor(ArrTime / 100) AS INTEGER) END AS arr_hour, CASE WHEN ArrTime = floor(ArrTime) AND ((ArrTime >= 0 AND ArrTime < 2400 AND ArrTime % 100 < 60) OR ArrTime = 2400) THEN CAST(ArrTime % 100 AS INTEGER) END AS arr_minute
FROM flight_records
