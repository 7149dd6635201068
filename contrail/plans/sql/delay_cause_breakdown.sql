-- Reference result of delay_cause_breakdown, in DuckDB SQL over the raw tables.
WITH first_delivered AS (
  SELECT * FROM flight_records
  QUALIFY row_number() OVER (PARTITION BY FlightDate, IATA_Code_Marketing_Airline, Flight_Number_Marketing_Airline, Origin ORDER BY ingested_at) = 1
),
reports AS (
  SELECT f.IATA_Code_Operating_Airline AS operating_iata,
    year(CASE WHEN regexp_full_match(d.FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(d.FlightDate AS DATE) END)::INT AS year, d.*
  FROM (SELECT DISTINCT * FROM delay_causes) d LEFT JOIN first_delivered f
    ON d.FlightDate = f.FlightDate AND d.IATA_Code_Marketing_Airline = f.IATA_Code_Marketing_Airline
    AND d.Flight_Number_Marketing_Airline = f.Flight_Number_Marketing_Airline AND d.Origin = f.Origin
),
minutes AS (
  SELECT operating_iata, year, 'carrier' AS cause, coalesce(CarrierDelay, 0) AS m FROM reports
  UNION ALL SELECT operating_iata, year, 'weather', coalesce(WeatherDelay, 0) FROM reports
  UNION ALL SELECT operating_iata, year, 'airspace', coalesce(NASDelay, 0) FROM reports
  UNION ALL SELECT operating_iata, year, 'security', coalesce(SecurityDelay, 0) FROM reports
  UNION ALL SELECT operating_iata, year, 'late_aircraft', coalesce(LateAircraftDelay, 0) FROM reports
)
SELECT operating_iata, year, cause, count(*) FILTER (m > 0) AS delayed_flights, sum(m) AS delay_minutes,
  100 * sum(m) / nullif(sum(sum(m)) OVER (PARTITION BY operating_iata, year), 0) AS delay_pct
FROM minutes GROUP BY operating_iata, year, cause
