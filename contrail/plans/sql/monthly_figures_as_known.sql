-- Reference result of monthly_figures_as_known, in DuckDB SQL over the raw tables: every version against every report day.
WITH first_delivered AS (
  SELECT * FROM flight_records
  QUALIFY row_number() OVER (PARTITION BY FlightDate, IATA_Code_Marketing_Airline, Flight_Number_Marketing_Airline, Origin ORDER BY ingested_at) = 1
),
events AS (
  SELECT FlightDate, IATA_Code_Marketing_Airline, Flight_Number_Marketing_Airline, Origin, ingested_at AS valid_from, NULL::TIMESTAMPTZ AS revised_at, NULL::BIGINT AS correction_id,
    'update' AS action, DepDelayMinutes, ArrDelayMinutes, Cancelled FROM first_delivered
  UNION ALL
  SELECT FlightDate, IATA_Code_Marketing_Airline, Flight_Number_Marketing_Airline, Origin, greatest(c.revised_at, f.delivered), c.revised_at, c.correction_id,
    c.action, c.DepDelayMinutes, c.ArrDelayMinutes, c.Cancelled
  FROM (SELECT DISTINCT * FROM flight_corrections) c
  JOIN (SELECT FlightDate, IATA_Code_Marketing_Airline, Flight_Number_Marketing_Airline, Origin, ingested_at AS delivered FROM first_delivered) f
    USING (FlightDate, IATA_Code_Marketing_Airline, Flight_Number_Marketing_Airline, Origin)
),
counted AS (
  SELECT * FROM events QUALIFY row_number() OVER (PARTITION BY FlightDate, IATA_Code_Marketing_Airline, Flight_Number_Marketing_Airline, Origin, valid_from
    ORDER BY revised_at DESC NULLS LAST, correction_id DESC NULLS LAST) = 1
),
versions AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY FlightDate, IATA_Code_Marketing_Airline, Flight_Number_Marketing_Airline, Origin ORDER BY valid_from) AS valid_to FROM counted
),
dated AS (
  SELECT *, CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(FlightDate AS DATE) END AS day FROM versions WHERE action <> 'delete'
),
report_days AS (SELECT unnest(generate_series(DATE '1990-01-01', DATE '2024-02-01', INTERVAL 1 MONTH))::DATE AS as_of)
SELECT year(day)::INTEGER AS year, month(day)::INTEGER AS month, as_of, count(*) AS flights, count_if(Cancelled IS TRUE) AS cancelled_flights,
  count_if(Cancelled IS NOT TRUE AND coalesce(ArrDelayMinutes > 30, false)) AS delayed_flights, avg(DepDelayMinutes) AS avg_dep_delay
FROM dated JOIN report_days ON as_of > last_day(day) AND valid_from <= as_of::TIMESTAMPTZ AND (valid_to IS NULL OR valid_to > as_of::TIMESTAMPTZ)
GROUP BY ALL
