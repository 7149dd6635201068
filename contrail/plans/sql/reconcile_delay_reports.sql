-- Reference result of reconcile_delay_reports, in DuckDB SQL over the raw tables.
WITH records AS (
  SELECT *, coalesce(CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(FlightDate, '%Y-%m-%d') END,
    CASE WHEN regexp_full_match(FlightDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(FlightDate, '%m/%d/%Y') END,
    CASE WHEN regexp_full_match(FlightDate, '[0-9]{8}') THEN try_strptime(FlightDate, '%Y%m%d') END)::DATE AS flight_date FROM flight_records
),
flights AS (
  SELECT flight_date, IATA_Code_Marketing_Airline AS marketing_iata, Flight_Number_Marketing_Airline::BIGINT AS flight_number, Origin AS origin, ArrDelayMinutes AS arr_delay_minutes
  FROM records WHERE flight_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY flight_date, IATA_Code_Marketing_Airline, Flight_Number_Marketing_Airline, Origin ORDER BY ingested_at, FlightDate) = 1
),
reports AS (
  SELECT coalesce(CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(FlightDate, '%Y-%m-%d') END,
    CASE WHEN regexp_full_match(FlightDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(FlightDate, '%m/%d/%Y') END,
    CASE WHEN regexp_full_match(FlightDate, '[0-9]{8}') THEN try_strptime(FlightDate, '%Y%m%d') END)::DATE AS flight_date,
    IATA_Code_Marketing_Airline AS marketing_iata, Flight_Number_Marketing_Airline AS flight_number, Origin AS origin,
    sum(list_sum([CarrierDelay, WeatherDelay, NASDelay, SecurityDelay, LateAircraftDelay])) AS reported_minutes
  FROM (SELECT DISTINCT * FROM delay_causes) GROUP BY ALL
),
paired AS (
  SELECT f.flight_date, f.marketing_iata, f.flight_number, f.origin, f.arr_delay_minutes, r.reported_minutes, true AS known, r.origin IS NOT NULL AS reported
  FROM flights f LEFT JOIN reports r USING (flight_date, marketing_iata, flight_number, origin)
  UNION ALL
  SELECT r.flight_date, r.marketing_iata, r.flight_number, r.origin, NULL, r.reported_minutes, false, true
  FROM reports r ANTI JOIN flights f USING (flight_date, marketing_iata, flight_number, origin) WHERE r.flight_date IS NOT NULL
),
judged AS (
  SELECT *, CASE WHEN NOT known THEN 'unknown_flight' WHEN arr_delay_minutes >= 15 AND NOT reported THEN 'missing_report'
    WHEN reported AND (arr_delay_minutes IS NULL OR arr_delay_minutes < 15) THEN 'not_due' WHEN reported AND reported_minutes IS NULL THEN 'no_cause'
    WHEN abs(reported_minutes - arr_delay_minutes) >= 0.5 THEN 'wrong_total' END AS problem FROM paired
)
SELECT flight_date, marketing_iata, flight_number, origin, problem, arr_delay_minutes, reported_minutes FROM judged WHERE problem IS NOT NULL
