-- Reference result of upsert_flight_corrections, in DuckDB SQL over the raw tables.
WITH c AS (SELECT DISTINCT * FROM flight_corrections),
w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY FlightDate, IATA_Code_Marketing_Airline, Flight_Number_Marketing_Airline, Origin
                                 ORDER BY revised_at DESC, correction_id DESC) AS rn
    FROM c) x WHERE rn = 1
)
SELECT
  r.FlightDate,
  r.Origin,
  r.OriginCityName,
  r.OriginStateName,
  r.Dest,
  r.DestCityName,
  r.DestStateName,
  r.IATA_Code_Marketing_Airline,
  r.Flight_Number_Marketing_Airline,
  r.IATA_Code_Operating_Airline,
  r.Tail_Number,
  r.CRSDepTime,
  CASE WHEN w.action = 'update' THEN w.DepTime ELSE r.DepTime END AS DepTime,
  CASE WHEN w.action = 'update' THEN w.DepDelayMinutes ELSE r.DepDelayMinutes END AS DepDelayMinutes,
  CASE WHEN w.action = 'update' THEN w.ArrTime ELSE r.ArrTime END AS ArrTime,
  CASE WHEN w.action = 'update' THEN w.ArrDelayMinutes ELSE r.ArrDelayMinutes END AS ArrDelayMinutes,
  CASE WHEN w.action = 'update' THEN w.Cancelled ELSE r.Cancelled END AS Cancelled,
  CASE WHEN w.action = 'update' THEN w.Diverted ELSE r.Diverted END AS Diverted,
  r.CRSElapsedTime,
  CASE WHEN w.action = 'update' THEN w.ActualElapsedTime ELSE r.ActualElapsedTime END AS ActualElapsedTime,
  r.Distance,
  r.ingested_at,
  r.source_file
FROM flight_records r LEFT JOIN w
  ON w.FlightDate = r.FlightDate AND w.IATA_Code_Marketing_Airline = r.IATA_Code_Marketing_Airline
 AND w.Flight_Number_Marketing_Airline = r.Flight_Number_Marketing_Airline AND w.Origin = r.Origin
WHERE w.action IS NULL OR w.action <> 'delete'
