-- Reference result of top_routes, in DuckDB SQL over the raw tables.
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
r AS (SELECT Origin AS origin, Dest AS dest, count(*) AS c FROM flight_records GROUP BY 1, 2)
SELECT r.origin, r.dest,
       r.origin || ' (' || oa.city || ') → ' || r.dest || ' (' || da.city || ')' AS route,
       CAST(r.c AS BIGINT) AS flights_count
FROM r LEFT JOIN airports oa ON oa.code = r.origin LEFT JOIN airports da ON da.code = r.dest
ORDER BY flights_count DESC, origin, dest LIMIT 10
