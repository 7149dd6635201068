-- Reference result of correlation_matrix, in DuckDB SQL over the raw tables.
WITH m AS (
  SELECT DepDelayMinutes AS dep_delay_minutes, ArrDelayMinutes AS arr_delay_minutes, Distance AS distance,
         ActualElapsedTime AS actual_elapsed_time,
         Distance * 1.60934 / 1000.0 + DepDelayMinutes / 30.0 AS flight_complexity_score
  FROM flight_records
)
SELECT 'dep_delay_minutes' AS column_a, 'dep_delay_minutes' AS column_b, CASE WHEN regr_sxx(dep_delay_minutes, dep_delay_minutes) > 0 THEN 1.0 END AS corr FROM m
UNION ALL SELECT 'dep_delay_minutes' AS column_a, 'arr_delay_minutes' AS column_b, greatest(-1.0, least(1.0, regr_sxy(arr_delay_minutes, dep_delay_minutes) / nullif(sqrt(regr_sxx(arr_delay_minutes, dep_delay_minutes) * regr_syy(arr_delay_minutes, dep_delay_minutes)), 0))) AS corr FROM m
UNION ALL SELECT 'dep_delay_minutes' AS column_a, 'distance' AS column_b, greatest(-1.0, least(1.0, regr_sxy(distance, dep_delay_minutes) / nullif(sqrt(regr_sxx(distance, dep_delay_minutes) * regr_syy(distance, dep_delay_minutes)), 0))) AS corr FROM m
UNION ALL SELECT 'dep_delay_minutes' AS column_a, 'actual_elapsed_time' AS column_b, greatest(-1.0, least(1.0, regr_sxy(actual_elapsed_time, dep_delay_minutes) / nullif(sqrt(regr_sxx(actual_elapsed_time, dep_delay_minutes) * regr_syy(actual_elapsed_time, dep_delay_minutes)), 0))) AS corr FROM m
UNION ALL SELECT 'dep_delay_minutes' AS column_a, 'flight_complexity_score' AS column_b, greatest(-1.0, least(1.0, regr_sxy(flight_complexity_score, dep_delay_minutes) / nullif(sqrt(regr_sxx(flight_complexity_score, dep_delay_minutes) * regr_syy(flight_complexity_score, dep_delay_minutes)), 0))) AS corr FROM m
UNION ALL SELECT 'arr_delay_minutes' AS column_a, 'dep_delay_minutes' AS column_b, greatest(-1.0, least(1.0, regr_sxy(arr_delay_minutes, dep_delay_minutes) / nullif(sqrt(regr_sxx(arr_delay_minutes, dep_delay_minutes) * regr_syy(arr_delay_minutes, dep_delay_minutes)), 0))) AS corr FROM m
UNION ALL SELECT 'arr_delay_minutes' AS column_a, 'arr_delay_minutes' AS column_b, CASE WHEN regr_sxx(arr_delay_minutes, arr_delay_minutes) > 0 THEN 1.0 END AS corr FROM m
UNION ALL SELECT 'arr_delay_minutes' AS column_a, 'distance' AS column_b, greatest(-1.0, least(1.0, regr_sxy(distance, arr_delay_minutes) / nullif(sqrt(regr_sxx(distance, arr_delay_minutes) * regr_syy(distance, arr_delay_minutes)), 0))) AS corr FROM m
UNION ALL SELECT 'arr_delay_minutes' AS column_a, 'actual_elapsed_time' AS column_b, greatest(-1.0, least(1.0, regr_sxy(actual_elapsed_time, arr_delay_minutes) / nullif(sqrt(regr_sxx(actual_elapsed_time, arr_delay_minutes) * regr_syy(actual_elapsed_time, arr_delay_minutes)), 0))) AS corr FROM m
UNION ALL SELECT 'arr_delay_minutes' AS column_a, 'flight_complexity_score' AS column_b, greatest(-1.0, least(1.0, regr_sxy(flight_complexity_score, arr_delay_minutes) / nullif(sqrt(regr_sxx(flight_complexity_score, arr_delay_minutes) * regr_syy(flight_complexity_score, arr_delay_minutes)), 0))) AS corr FROM m
UNION ALL SELECT 'distance' AS column_a, 'dep_delay_minutes' AS column_b, greatest(-1.0, least(1.0, regr_sxy(distance, dep_delay_minutes) / nullif(sqrt(regr_sxx(distance, dep_delay_minutes) * regr_syy(distance, dep_delay_minutes)), 0))) AS corr FROM m
UNION ALL SELECT 'distance' AS column_a, 'arr_delay_minutes' AS column_b, greatest(-1.0, least(1.0, regr_sxy(distance, arr_delay_minutes) / nullif(sqrt(regr_sxx(distance, arr_delay_minutes) * regr_syy(distance, arr_delay_minutes)), 0))) AS corr FROM m
UNION ALL SELECT 'distance' AS column_a, 'distance' AS column_b, CASE WHEN regr_sxx(distance, distance) > 0 THEN 1.0 END AS corr FROM m
UNION ALL SELECT 'distance' AS column_a, 'actual_elapsed_time' AS column_b, greatest(-1.0, least(1.0, regr_sxy(actual_elapsed_time, distance) / nullif(sqrt(regr_sxx(actual_elapsed_time, distance) * regr_syy(actual_elapsed_time, distance)), 0))) AS corr FROM m
UNION ALL SELECT 'distance' AS column_a, 'flight_complexity_score' AS column_b, greatest(-1.0, least(1.0, regr_sxy(flight_complexity_score, distance) / nullif(sqrt(regr_sxx(flight_complexity_score, distance) * regr_syy(flight_complexity_score, distance)), 0))) AS corr FROM m
UNION ALL SELECT 'actual_elapsed_time' AS column_a, 'dep_delay_minutes' AS column_b, greatest(-1.0, least(1.0, regr_sxy(actual_elapsed_time, dep_delay_minutes) / nullif(sqrt(regr_sxx(actual_elapsed_time, dep_delay_minutes) * regr_syy(actual_elapsed_time, dep_delay_minutes)), 0))) AS corr FROM m
UNION ALL SELECT 'actual_elapsed_time' AS column_a, 'arr_delay_minutes' AS column_b, greatest(-1.0, least(1.0, regr_sxy(actual_elapsed_time, arr_delay_minutes) / nullif(sqrt(regr_sxx(actual_elapsed_time, arr_delay_minutes) * regr_syy(actual_elapsed_time, arr_delay_minutes)), 0))) AS corr FROM m
UNION ALL SELECT 'actual_elapsed_time' AS column_a, 'distance' AS column_b, greatest(-1.0, least(1.0, regr_sxy(actual_elapsed_time, distance) / nullif(sqrt(regr_sxx(actual_elapsed_time, distance) * regr_syy(actual_elapsed_time, distance)), 0))) AS corr FROM m
UNION ALL SELECT 'actual_elapsed_time' AS column_a, 'actual_elapsed_time' AS column_b, CASE WHEN regr_sxx(actual_elapsed_time, actual_elapsed_time) > 0 THEN 1.0 END AS corr FROM m
UNION ALL SELECT 'actual_elapsed_time' AS column_a, 'flight_complexity_score' AS column_b, greatest(-1.0, least(1.0, regr_sxy(flight_complexity_score, actual_elapsed_time) / nullif(sqrt(regr_sxx(flight_complexity_score, actual_elapsed_time) * regr_syy(flight_complexity_score, actual_elapsed_time)), 0))) AS corr FROM m
UNION ALL SELECT 'flight_complexity_score' AS column_a, 'dep_delay_minutes' AS column_b, greatest(-1.0, least(1.0, regr_sxy(flight_complexity_score, dep_delay_minutes) / nullif(sqrt(regr_sxx(flight_complexity_score, dep_delay_minutes) * regr_syy(flight_complexity_score, dep_delay_minutes)), 0))) AS corr FROM m
UNION ALL SELECT 'flight_complexity_score' AS column_a, 'arr_delay_minutes' AS column_b, greatest(-1.0, least(1.0, regr_sxy(flight_complexity_score, arr_delay_minutes) / nullif(sqrt(regr_sxx(flight_complexity_score, arr_delay_minutes) * regr_syy(flight_complexity_score, arr_delay_minutes)), 0))) AS corr FROM m
UNION ALL SELECT 'flight_complexity_score' AS column_a, 'distance' AS column_b, greatest(-1.0, least(1.0, regr_sxy(flight_complexity_score, distance) / nullif(sqrt(regr_sxx(flight_complexity_score, distance) * regr_syy(flight_complexity_score, distance)), 0))) AS corr FROM m
UNION ALL SELECT 'flight_complexity_score' AS column_a, 'actual_elapsed_time' AS column_b, greatest(-1.0, least(1.0, regr_sxy(flight_complexity_score, actual_elapsed_time) / nullif(sqrt(regr_sxx(flight_complexity_score, actual_elapsed_time) * regr_syy(flight_complexity_score, actual_elapsed_time)), 0))) AS corr FROM m
UNION ALL SELECT 'flight_complexity_score' AS column_a, 'flight_complexity_score' AS column_b, CASE WHEN regr_sxx(flight_complexity_score, flight_complexity_score) > 0 THEN 1.0 END AS corr FROM m
