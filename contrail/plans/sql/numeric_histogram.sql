-- Reference result of numeric_histogram, in DuckDB SQL over the raw tables.
WITH m AS (
  SELECT DepDelayMinutes AS dep_delay_minutes, ArrDelayMinutes AS arr_delay_minutes, Distance AS distance,
         ActualElapsedTime AS actual_elapsed_time,
         Distance * 1.60934 / 1000.0 + DepDelayMinutes / 30.0 AS flight_complexity_score
  FROM flight_records
),
v AS (
  SELECT 'dep_delay_minutes' AS column_name, CAST(dep_delay_minutes AS DOUBLE) AS value FROM m WHERE dep_delay_minutes IS NOT NULL
  UNION ALL SELECT 'arr_delay_minutes' AS column_name, CAST(arr_delay_minutes AS DOUBLE) AS value FROM m WHERE arr_delay_minutes IS NOT NULL
  UNION ALL SELECT 'distance' AS column_name, CAST(distance AS DOUBLE) AS value FROM m WHERE distance IS NOT NULL
  UNION ALL SELECT 'actual_elapsed_time' AS column_name, CAST(actual_elapsed_time AS DOUBLE) AS value FROM m WHERE actual_elapsed_time IS NOT NULL
  UNION ALL SELECT 'flight_complexity_score' AS column_name, CAST(flight_complexity_score AS DOUBLE) AS value FROM m WHERE flight_complexity_score IS NOT NULL
),
b AS (
  SELECT column_name, min(value) AS lo, max(value) AS hi, (max(value) - min(value)) / 40.0 AS w,
         CASE WHEN max(value) > min(value) THEN 40 ELSE 1 END AS nb
  FROM v GROUP BY column_name
),
g AS (
  SELECT v.column_name, v.value, b.lo, b.w, b.nb, CAST(floor((v.value - b.lo) / b.w) AS INTEGER) + 1 AS g
  FROM v JOIN b USING (column_name)
),
binned AS (
  SELECT column_name,
         CASE WHEN nb = 1 THEN 1
              ELSE least(greatest(CASE WHEN value < lo + (g - 1) * w THEN g - 1
                                       WHEN value >= lo + g * w THEN g + 1 ELSE g END, 1), 40) END AS bin
  FROM g
),
c AS (SELECT column_name, bin, count(*) AS n FROM binned GROUP BY 1, 2),
grid AS (SELECT b.*, CAST(s.bin AS INTEGER) AS bin FROM b, LATERAL (SELECT unnest(range(1, b.nb + 1)) AS bin) s)
SELECT grid.column_name, grid.bin,
       CASE WHEN nb = 1 THEN lo ELSE lo + (grid.bin - 1) * w END AS lower,
       CASE WHEN nb = 1 THEN lo ELSE lo + grid.bin * w END AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM grid LEFT JOIN c ON c.column_name = grid.column_name AND c.bin = grid.bin
