-- Reference result of duplicate_row_count, in DuckDB SQL over the raw tables.
SELECT
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT FlightDate, Origin, OriginCityName, OriginStateName, Dest, DestCityName, DestStateName, IATA_Code_Marketing_Airline, Flight_Number_Marketing_Airline, IATA_Code_Operating_Airline, Tail_Number, CRSDepTime, DepTime, DepDelayMinutes, ArrTime, ArrDelayMinutes, Cancelled, Diverted, CRSElapsedTime, ActualElapsedTime, Distance, ingested_at, source_file FROM flight_records) x) AS BIGINT) AS exact_duplicate_rows,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT FlightDate, IATA_Code_Marketing_Airline, Flight_Number_Marketing_Airline, Origin FROM flight_records) y) AS BIGINT) AS duplicate_flight_keys
FROM flight_records
