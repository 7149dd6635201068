-- Reference result of build_dim_time, in DuckDB SQL over the raw tables.
WITH times AS (
  SELECT CASE WHEN DepTime = floor(DepTime) AND ((DepTime >= 0 AND DepTime < 2400 AND DepTime % 100 < 60) OR DepTime = 2400) THEN CAST(floor(DepTime / 100) AS INTEGER) END AS h, CASE WHEN DepTime = floor(DepTime) AND ((DepTime >= 0 AND DepTime < 2400 AND DepTime % 100 < 60) OR DepTime = 2400) THEN CAST(DepTime % 100 AS INTEGER) END AS m FROM flight_records
  UNION
  SELECT CASE WHEN ArrTime = floor(ArrTime) AND ((ArrTime >= 0 AND ArrTime < 2400 AND ArrTime % 100 < 60) OR ArrTime = 2400) THEN CAST(floor(ArrTime / 100) AS INTEGER) END, CASE WHEN ArrTime = floor(ArrTime) AND ((ArrTime >= 0 AND ArrTime < 2400 AND ArrTime % 100 < 60) OR ArrTime = 2400) THEN CAST(ArrTime % 100 AS INTEGER) END FROM flight_records
)
SELECT printf('%02d%02d', h, m) AS time_id, h AS hour, m AS minute,
       CASE WHEN h >= 5 AND h < 12 THEN 'morning' WHEN h >= 12 AND h < 17 THEN 'afternoon'
            WHEN h >= 17 AND h < 21 THEN 'evening' ELSE 'night' END AS period_of_day
FROM times WHERE h IS NOT NULL
