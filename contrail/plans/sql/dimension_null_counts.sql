-- Reference result of dimension_null_counts, in DuckDB SQL over the raw tables.
WITH spellings AS (
  SELECT code, city, state, count(*) AS n FROM (
    SELECT Origin AS code, OriginCityName AS city, OriginStateName AS state FROM flight_records
    UNION ALL
    SELECT Dest, DestCityName, DestStateName FROM flight_records) s
  WHERE code IS NOT NULL GROUP BY code, city, state
),
airports AS (
  SELECT code, city, state FROM (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY n DESC, city ASC NULLS LAST, state ASC NULLS LAST) AS r
    FROM spellings) x WHERE r = 1
),
names AS (
  SELECT Code, min(Description) AS airline_name FROM carriers WHERE Code IS NOT NULL GROUP BY Code
),
mk AS (SELECT DISTINCT IATA_Code_Marketing_Airline AS c FROM flight_records WHERE IATA_Code_Marketing_Airline IS NOT NULL),
op AS (SELECT DISTINCT IATA_Code_Operating_Airline AS c FROM flight_records WHERE IATA_Code_Operating_Airline IS NOT NULL)
SELECT 'dim_airport' AS table_name, 'airport_id' AS column_name, CAST(0 AS BIGINT) AS missing_count
UNION ALL SELECT 'dim_airport', 'airport_code', 0
UNION ALL SELECT 'dim_airport', 'city_name', (SELECT count_if(city IS NULL) FROM airports)
UNION ALL SELECT 'dim_airport', 'state_name', (SELECT count_if(state IS NULL) FROM airports)
UNION ALL SELECT 'dim_airport', 'country', 0
UNION ALL SELECT 'dim_marketing_airline', 'marketing_airline_id', 0
UNION ALL SELECT 'dim_marketing_airline', 'iata_code', 0
UNION ALL SELECT 'dim_marketing_airline', 'airline_name', (SELECT count_if(n.airline_name IS NULL) FROM mk LEFT JOIN names n ON n.Code = mk.c)
UNION ALL SELECT 'dim_operating_airline', 'operating_airline_id', 0
UNION ALL SELECT 'dim_operating_airline', 'iata_code', 0
UNION ALL SELECT 'dim_operating_airline', 'airline_name', (SELECT count_if(n.airline_name IS NULL) FROM op LEFT JOIN names n ON n.Code = op.c)
UNION ALL SELECT 'dim_date', c, 0 FROM (VALUES ('date_id'), ('flight_date'), ('year'), ('quarter'), ('month'), ('day_of_month'), ('week_of_year'), ('is_weekend')) t(c)
UNION ALL SELECT 'dim_time', c, 0 FROM (VALUES ('time_id'), ('hour'), ('minute'), ('period_of_day')) t(c)
