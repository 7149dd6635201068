-- Reference result of monthly_delay_share, in DuckDB SQL over the raw tables.
WITH f AS (
  SELECT *,
    CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(FlightDate AS DATE) END AS d,
    CASE WHEN DepTime = floor(DepTime) AND ((DepTime >= 0 AND DepTime < 2400 AND DepTime % 100 < 60) OR DepTime = 2400) THEN CAST(floor(DepTime / 100) AS INTEGER) END AS dep_hour,
    CASE WHEN DepTime = floor(DepTime) AND ((DepTime >= 0 AND DepTime < 2400 AND DepTime % 100 < 60) OR DepTime = 2400) THEN CAST(DepTime % 100 AS INTEGER) END AS dep_minute,
    CASE WHEN Cancelled THEN 'cancelled' WHEN ArrDelayMinutes > 30 THEN 'delayed' ELSE 'on_time' END AS status
  FROM flight_records
),
names AS (
  SELECT Code, min(Description) AS airline_name FROM carriers WHERE Code IS NOT NULL GROUP BY Code
),
c AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         IATA_Code_Marketing_Airline AS iata_code, count(*) AS delay_count
  FROM f WHERE status = 'delayed' AND d IS NOT NULL AND IATA_Code_Marketing_Airline IS NOT NULL
  GROUP BY 1, 2, 3
),
t AS (SELECT *, CAST(sum(delay_count) OVER (PARTITION BY year, month) AS BIGINT) AS total_delays_in_month FROM c)
SELECT t.year, t.month, CASE WHEN t.iata_code IS NOT NULL THEN md5(concat_ws('|', 'marketing_airline', t.iata_code)) END AS marketing_airline_id, t.iata_code,
       n.airline_name, CAST(t.delay_count AS BIGINT) AS delay_count, t.total_delays_in_month,
       CASE WHEN CAST(t.total_delays_in_month AS DOUBLE) > 0 THEN sign(CAST(100.0 * (t.delay_count) AS DOUBLE)) * floor((200.0 * abs(CAST(100.0 * (t.delay_count) AS DOUBLE)) + CAST(t.total_delays_in_month AS DOUBLE)) / (2.0 * CAST(t.total_delays_in_month AS DOUBLE))) / 100.0 END AS delay_pct
FROM t LEFT JOIN names n ON n.Code = t.iata_code
ORDER BY year, month, delay_pct DESC, iata_code
