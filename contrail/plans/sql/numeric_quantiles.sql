-- Reference result of numeric_quantiles, in DuckDB SQL over the raw tables.
WITH m AS (
  SELECT DepDelayMinutes AS dep_delay_minutes, ArrDelayMinutes AS arr_delay_minutes, Distance AS distance,
         ActualElapsedTime AS actual_elapsed_time,
         Distance * 1.60934 / 1000.0 + DepDelayMinutes / 30.0 AS flight_complexity_score
  FROM flight_records
)
SELECT 'dep_delay_minutes' AS column_name, CAST(0.25 AS DOUBLE) AS prob, quantile_disc(dep_delay_minutes, 0.25) AS value FROM m
UNION ALL SELECT 'dep_delay_minutes' AS column_name, CAST(0.5 AS DOUBLE) AS prob, quantile_disc(dep_delay_minutes, 0.5) AS value FROM m
UNION ALL SELECT 'dep_delay_minutes' AS column_name, CAST(0.75 AS DOUBLE) AS prob, quantile_disc(dep_delay_minutes, 0.75) AS value FROM m
UNION ALL SELECT 'dep_delay_minutes' AS column_name, CAST(0.95 AS DOUBLE) AS prob, quantile_disc(dep_delay_minutes, 0.95) AS value FROM m
UNION ALL SELECT 'dep_delay_minutes' AS column_name, CAST(0.99 AS DOUBLE) AS prob, quantile_disc(dep_delay_minutes, 0.99) AS value FROM m
UNION ALL SELECT 'arr_delay_minutes' AS column_name, CAST(0.25 AS DOUBLE) AS prob, quantile_disc(arr_delay_minutes, 0.25) AS value FROM m
UNION ALL SELECT 'arr_delay_minutes' AS column_name, CAST(0.5 AS DOUBLE) AS prob, quantile_disc(arr_delay_minutes, 0.5) AS value FROM m
UNION ALL SELECT 'arr_delay_minutes' AS column_name, CAST(0.75 AS DOUBLE) AS prob, quantile_disc(arr_delay_minutes, 0.75) AS value FROM m
UNION ALL SELECT 'arr_delay_minutes' AS column_name, CAST(0.95 AS DOUBLE) AS prob, quantile_disc(arr_delay_minutes, 0.95) AS value FROM m
UNION ALL SELECT 'arr_delay_minutes' AS column_name, CAST(0.99 AS DOUBLE) AS prob, quantile_disc(arr_delay_minutes, 0.99) AS value FROM m
UNION ALL SELECT 'distance' AS column_name, CAST(0.25 AS DOUBLE) AS prob, quantile_disc(distance, 0.25) AS value FROM m
UNION ALL SELECT 'distance' AS column_name, CAST(0.5 AS DOUBLE) AS prob, quantile_disc(distance, 0.5) AS value FROM m
UNION ALL SELECT 'distance' AS column_name, CAST(0.75 AS DOUBLE) AS prob, quantile_disc(distance, 0.75) AS value FROM m
UNION ALL SELECT 'distance' AS column_name, CAST(0.95 AS DOUBLE) AS prob, quantile_disc(distance, 0.95) AS value FROM m
UNION ALL SELECT 'distance' AS column_name, CAST(0.99 AS DOUBLE) AS prob, quantile_disc(distance, 0.99) AS value FROM m
UNION ALL SELECT 'actual_elapsed_time' AS column_name, CAST(0.25 AS DOUBLE) AS prob, quantile_disc(actual_elapsed_time, 0.25) AS value FROM m
UNION ALL SELECT 'actual_elapsed_time' AS column_name, CAST(0.5 AS DOUBLE) AS prob, quantile_disc(actual_elapsed_time, 0.5) AS value FROM m
UNION ALL SELECT 'actual_elapsed_time' AS column_name, CAST(0.75 AS DOUBLE) AS prob, quantile_disc(actual_elapsed_time, 0.75) AS value FROM m
UNION ALL SELECT 'actual_elapsed_time' AS column_name, CAST(0.95 AS DOUBLE) AS prob, quantile_disc(actual_elapsed_time, 0.95) AS value FROM m
UNION ALL SELECT 'actual_elapsed_time' AS column_name, CAST(0.99 AS DOUBLE) AS prob, quantile_disc(actual_elapsed_time, 0.99) AS value FROM m
UNION ALL SELECT 'flight_complexity_score' AS column_name, CAST(0.25 AS DOUBLE) AS prob, quantile_disc(flight_complexity_score, 0.25) AS value FROM m
UNION ALL SELECT 'flight_complexity_score' AS column_name, CAST(0.5 AS DOUBLE) AS prob, quantile_disc(flight_complexity_score, 0.5) AS value FROM m
UNION ALL SELECT 'flight_complexity_score' AS column_name, CAST(0.75 AS DOUBLE) AS prob, quantile_disc(flight_complexity_score, 0.75) AS value FROM m
UNION ALL SELECT 'flight_complexity_score' AS column_name, CAST(0.95 AS DOUBLE) AS prob, quantile_disc(flight_complexity_score, 0.95) AS value FROM m
UNION ALL SELECT 'flight_complexity_score' AS column_name, CAST(0.99 AS DOUBLE) AS prob, quantile_disc(flight_complexity_score, 0.99) AS value FROM m
