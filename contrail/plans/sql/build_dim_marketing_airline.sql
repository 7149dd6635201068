-- Reference result of build_dim_marketing_airline, in DuckDB SQL over the raw tables.
WITH names AS (
  SELECT Code, min(Description) AS airline_name FROM carriers WHERE Code IS NOT NULL GROUP BY Code
),
codes AS (SELECT DISTINCT IATA_Code_Marketing_Airline AS iata_code FROM flight_records WHERE IATA_Code_Marketing_Airline IS NOT NULL)
SELECT CASE WHEN c.iata_code IS NOT NULL THEN md5(concat_ws('|', 'marketing_airline', c.iata_code)) END AS marketing_airline_id, c.iata_code, n.airline_name
FROM codes c LEFT JOIN names n ON n.Code = c.iata_code
