-- Reference result of top_duplicate_groups, in DuckDB SQL over the raw tables.
SELECT FlightDate, IATA_Code_Marketing_Airline, Flight_Number_Marketing_Airline, Origin, ingested_at,
       CAST(count(*) AS BIGINT) AS count
FROM flight_records GROUP BY FlightDate, Origin, OriginCityName, OriginStateName, Dest, DestCityName, DestStateName, IATA_Code_Marketing_Airline, Flight_Number_Marketing_Airline, IATA_Code_Operating_Airline, Tail_Number, CRSDepTime, DepTime, DepDelayMinutes, ArrTime, ArrDelayMinutes, Cancelled, Diverted, CRSElapsedTime, ActualElapsedTime, Distance, ingested_at, source_file HAVING count(*) > 1
ORDER BY count DESC, FlightDate, IATA_Code_Marketing_Airline, Flight_Number_Marketing_Airline, Origin, ingested_at
LIMIT 5
