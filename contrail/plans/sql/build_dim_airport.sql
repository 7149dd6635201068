-- Reference result of build_dim_airport, in DuckDB SQL over the raw tables.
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
)
SELECT CASE WHEN code IS NOT NULL THEN md5(concat_ws('|', 'airport', code)) END AS airport_id, code AS airport_code, city AS city_name, state AS state_name,
       'USA' AS country
FROM airports
