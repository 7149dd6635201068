-- Reference result of route_block_times, in DuckDB SQL over the raw tables.
WITH ranked AS (
  SELECT *, row_number() OVER (r ORDER BY ActualElapsedTime) AS place, count(*) OVER r AS n
  FROM flight_records WHERE CRSElapsedTime IS NOT NULL AND ActualElapsedTime > 0
  WINDOW r AS (PARTITION BY Origin, Dest, IATA_Code_Operating_Airline)
)
SELECT Origin AS origin, Dest AS dest, IATA_Code_Operating_Airline AS operating_iata, count(*) AS flights,
  avg(CRSElapsedTime) AS avg_scheduled_minutes,
  min(ActualElapsedTime) FILTER (2 * place >= n) AS median_minutes,
  min(ActualElapsedTime) FILTER (10 * place >= 9 * n) AS p90_minutes,
  100.0 * count(*) FILTER (ActualElapsedTime <= CRSElapsedTime) / count(*) AS within_schedule_pct
FROM ranked GROUP BY 1, 2, 3
