-- Reference result of top_airports, in DuckDB SQL over the raw tables.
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
ends AS (SELECT Origin AS code FROM flight_records UNION ALL SELECT Dest FROM flight_records)
SELECT e.code AS airport_code, a.city AS city_name, CAST(count(*) AS BIGINT) AS count
FROM ends e LEFT JOIN airports a ON a.code = e.code WHERE e.code IS NOT NULL
GROUP BY 1, 2 ORDER BY count DESC, airport_code LIMIT 10
