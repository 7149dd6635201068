-- Reference result of top_airlines, in DuckDB SQL over the raw tables.
WITH names AS (
  SELECT Code, min(Description) AS airline_name FROM carriers WHERE Code IS NOT NULL GROUP BY Code
)
SELECT r.IATA_Code_Operating_Airline AS iata_code, n.airline_name, CAST(count(*) AS BIGINT) AS flights_count
FROM flight_records r LEFT JOIN names n ON n.Code = r.IATA_Code_Operating_Airline
WHERE r.IATA_Code_Operating_Airline IS NOT NULL
GROUP BY 1, 2 ORDER BY flights_count DESC, iata_code LIMIT 10
