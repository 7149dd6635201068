-- Reference result of late_arrival_report, in DuckDB SQL over the raw tables.
WITH f AS (
  SELECT *, CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(FlightDate AS DATE) END AS d
  FROM flight_records
)
SELECT source_file, CAST(count(*) AS BIGINT) AS records,
       CAST(count_if(d IS NULL OR epoch_us(ingested_at) > epoch_us(d + INTERVAL 60 DAY)) AS BIGINT) AS late_records
FROM f GROUP BY source_file ORDER BY source_file
