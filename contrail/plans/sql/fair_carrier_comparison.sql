-- Reference result of fair_carrier_comparison, in DuckDB SQL over the raw tables.
WITH first_delivered AS (
  SELECT * FROM flight_records
  QUALIFY row_number() OVER (PARTITION BY FlightDate, IATA_Code_Marketing_Airline, Flight_Number_Marketing_Airline, Origin ORDER BY ingested_at) = 1
),
flights AS (
  SELECT row_number() OVER () AS id, Origin, Dest, date_trunc('month', try_cast(FlightDate AS DATE)) AS month, IATA_Code_Operating_Airline AS carrier, ArrDelayMinutes AS delay
  FROM first_delivered WHERE regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(FlightDate AS DATE) IS NOT NULL AND ArrDelayMinutes IS NOT NULL
),
benchmarked AS (
  SELECT a.id, a.carrier, a.delay, avg(b.delay) AS benchmark
  FROM flights a JOIN flights b ON a.Origin = b.Origin AND a.Dest = b.Dest AND a.month = b.month AND a.carrier IS DISTINCT FROM b.carrier
  GROUP BY ALL
)
SELECT carrier AS operating_iata, count(*) AS flights, avg(delay) AS avg_arr_delay, avg(benchmark) AS avg_benchmark FROM benchmarked GROUP BY carrier
