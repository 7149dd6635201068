-- Reference result of null_profile, in DuckDB SQL over the raw tables.
WITH c AS (
SELECT 'FlightDate' AS column_name, CAST(count_if(FlightDate IS NULL) AS BIGINT) AS missing_count, count(*) AS n FROM flight_records
UNION ALL SELECT 'Origin' AS column_name, CAST(count_if(Origin IS NULL) AS BIGINT) AS missing_count, count(*) AS n FROM flight_records
UNION ALL SELECT 'OriginCityName' AS column_name, CAST(count_if(OriginCityName IS NULL) AS BIGINT) AS missing_count, count(*) AS n FROM flight_records
UNION ALL SELECT 'OriginStateName' AS column_name, CAST(count_if(OriginStateName IS NULL) AS BIGINT) AS missing_count, count(*) AS n FROM flight_records
UNION ALL SELECT 'Dest' AS column_name, CAST(count_if(Dest IS NULL) AS BIGINT) AS missing_count, count(*) AS n FROM flight_records
UNION ALL SELECT 'DestCityName' AS column_name, CAST(count_if(DestCityName IS NULL) AS BIGINT) AS missing_count, count(*) AS n FROM flight_records
UNION ALL SELECT 'DestStateName' AS column_name, CAST(count_if(DestStateName IS NULL) AS BIGINT) AS missing_count, count(*) AS n FROM flight_records
UNION ALL SELECT 'IATA_Code_Marketing_Airline' AS column_name, CAST(count_if(IATA_Code_Marketing_Airline IS NULL) AS BIGINT) AS missing_count, count(*) AS n FROM flight_records
UNION ALL SELECT 'Flight_Number_Marketing_Airline' AS column_name, CAST(count_if(Flight_Number_Marketing_Airline IS NULL) AS BIGINT) AS missing_count, count(*) AS n FROM flight_records
UNION ALL SELECT 'IATA_Code_Operating_Airline' AS column_name, CAST(count_if(IATA_Code_Operating_Airline IS NULL) AS BIGINT) AS missing_count, count(*) AS n FROM flight_records
UNION ALL SELECT 'Tail_Number' AS column_name, CAST(count_if(Tail_Number IS NULL) AS BIGINT) AS missing_count, count(*) AS n FROM flight_records
UNION ALL SELECT 'CRSDepTime' AS column_name, CAST(count_if(CRSDepTime IS NULL) AS BIGINT) AS missing_count, count(*) AS n FROM flight_records
UNION ALL SELECT 'DepTime' AS column_name, CAST(count_if(DepTime IS NULL) AS BIGINT) AS missing_count, count(*) AS n FROM flight_records
UNION ALL SELECT 'DepDelayMinutes' AS column_name, CAST(count_if(DepDelayMinutes IS NULL) AS BIGINT) AS missing_count, count(*) AS n FROM flight_records
UNION ALL SELECT 'ArrTime' AS column_name, CAST(count_if(ArrTime IS NULL) AS BIGINT) AS missing_count, count(*) AS n FROM flight_records
UNION ALL SELECT 'ArrDelayMinutes' AS column_name, CAST(count_if(ArrDelayMinutes IS NULL) AS BIGINT) AS missing_count, count(*) AS n FROM flight_records
UNION ALL SELECT 'Cancelled' AS column_name, CAST(count_if(Cancelled IS NULL) AS BIGINT) AS missing_count, count(*) AS n FROM flight_records
UNION ALL SELECT 'Diverted' AS column_name, CAST(count_if(Diverted IS NULL) AS BIGINT) AS missing_count, count(*) AS n FROM flight_records
UNION ALL SELECT 'CRSElapsedTime' AS column_name, CAST(count_if(CRSElapsedTime IS NULL) AS BIGINT) AS missing_count, count(*) AS n FROM flight_records
UNION ALL SELECT 'ActualElapsedTime' AS column_name, CAST(count_if(ActualElapsedTime IS NULL) AS BIGINT) AS missing_count, count(*) AS n FROM flight_records
UNION ALL SELECT 'Distance' AS column_name, CAST(count_if(Distance IS NULL) AS BIGINT) AS missing_count, count(*) AS n FROM flight_records
UNION ALL SELECT 'ingested_at' AS column_name, CAST(count_if(ingested_at IS NULL) AS BIGINT) AS missing_count, count(*) AS n FROM flight_records
UNION ALL SELECT 'source_file' AS column_name, CAST(count_if(source_file IS NULL) AS BIGINT) AS missing_count, count(*) AS n FROM flight_records
)
SELECT column_name, missing_count, CASE WHEN CAST(n AS DOUBLE) > 0 THEN sign(CAST(100.0 * (missing_count) AS DOUBLE)) * floor((200.0 * abs(CAST(100.0 * (missing_count) AS DOUBLE)) + CAST(n AS DOUBLE)) / (2.0 * CAST(n AS DOUBLE))) / 100.0 END AS missing_pct
FROM c ORDER BY missing_count DESC, column_name
