-- Reference result of carrier_on_time_trend, in DuckDB SQL over the raw tables.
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
m AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, IATA_Code_Operating_Airline AS iata_code,
         count(*) AS flights, count_if(status = 'on_time') AS ok, count_if(status = 'delayed') AS late,
         count_if(status = 'cancelled') AS cx
  FROM f WHERE d IS NOT NULL AND IATA_Code_Operating_Airline IS NOT NULL GROUP BY 1, 2, 3
)
SELECT m.year, m.month, m.iata_code, n.airline_name, CAST(m.flights AS BIGINT) AS flights,
       CASE WHEN CAST(m.flights AS DOUBLE) > 0 THEN sign(CAST(100.0 * (m.ok) AS DOUBLE)) * floor((200.0 * abs(CAST(100.0 * (m.ok) AS DOUBLE)) + CAST(m.flights AS DOUBLE)) / (2.0 * CAST(m.flights AS DOUBLE))) / 100.0 END AS on_time_pct, CASE WHEN CAST(m.flights AS DOUBLE) > 0 THEN sign(CAST(100.0 * (m.late) AS DOUBLE)) * floor((200.0 * abs(CAST(100.0 * (m.late) AS DOUBLE)) + CAST(m.flights AS DOUBLE)) / (2.0 * CAST(m.flights AS DOUBLE))) / 100.0 END AS delayed_pct,
       CASE WHEN CAST(m.flights AS DOUBLE) > 0 THEN sign(CAST(100.0 * (m.cx) AS DOUBLE)) * floor((200.0 * abs(CAST(100.0 * (m.cx) AS DOUBLE)) + CAST(m.flights AS DOUBLE)) / (2.0 * CAST(m.flights AS DOUBLE))) / 100.0 END AS cancelled_pct
FROM m LEFT JOIN names n ON n.Code = m.iata_code
ORDER BY year, month, iata_code
