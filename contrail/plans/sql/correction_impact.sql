-- Reference result of correction_impact, in DuckDB SQL over the raw tables.
WITH w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY FlightDate, IATA_Code_Marketing_Airline, Flight_Number_Marketing_Airline, Origin
                                 ORDER BY revised_at DESC, correction_id DESC) AS rn
    FROM flight_corrections) x WHERE rn = 1
),
p AS (SELECT DISTINCT FlightDate, IATA_Code_Marketing_Airline, Flight_Number_Marketing_Airline, Origin FROM flight_records),
t AS (
  SELECT w.FlightDate, w.action, p.Origin IS NOT NULL AS present FROM w LEFT JOIN p
    ON p.FlightDate = w.FlightDate AND p.IATA_Code_Marketing_Airline = w.IATA_Code_Marketing_Airline
   AND p.Flight_Number_Marketing_Airline = w.Flight_Number_Marketing_Airline AND p.Origin = w.Origin
)
SELECT substr(FlightDate, 1, 7) AS flight_month,
       CAST(count_if(present AND action = 'update') AS BIGINT) AS updated,
       CAST(count_if(present AND action = 'delete') AS BIGINT) AS deleted,
       CAST(count_if(NOT present) AS BIGINT) AS unmatched
FROM t GROUP BY 1 ORDER BY 1
