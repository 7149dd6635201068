-- Reference result of airline_flight_count, in DuckDB SQL over the raw tables.
WITH names AS (
  SELECT Code, min(Description) AS airline_name FROM carriers WHERE Code IS NOT NULL GROUP BY Code
)
SELECT CAST(count(*) AS BIGINT) AS flight_count
FROM flight_records r JOIN names n ON n.Code = r.IATA_Code_Operating_Airline
WHERE n.airline_name LIKE '%Delta Air Lines%'
