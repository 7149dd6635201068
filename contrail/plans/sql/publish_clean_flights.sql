-- Reference result of publish_clean_flights, in DuckDB SQL over the raw tables.
WITH records AS (
  SELECT *, coalesce(CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(FlightDate, '%Y-%m-%d') END,
    CASE WHEN regexp_full_match(FlightDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(FlightDate, '%m/%d/%Y') END,
    CASE WHEN regexp_full_match(FlightDate, '[0-9]{8}') THEN try_strptime(FlightDate, '%Y%m%d') END)::DATE AS flight_date FROM flight_records
),
first_delivered AS (
  SELECT * FROM records WHERE flight_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY flight_date, IATA_Code_Marketing_Airline, Flight_Number_Marketing_Airline, Origin ORDER BY ingested_at, FlightDate) = 1
),
revisions AS (
  SELECT *, coalesce(CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(FlightDate, '%Y-%m-%d') END,
    CASE WHEN regexp_full_match(FlightDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(FlightDate, '%m/%d/%Y') END,
    CASE WHEN regexp_full_match(FlightDate, '[0-9]{8}') THEN try_strptime(FlightDate, '%Y%m%d') END)::DATE AS flight_date FROM flight_corrections
),
latest AS (
  SELECT * FROM revisions WHERE flight_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY flight_date, IATA_Code_Marketing_Airline, Flight_Number_Marketing_Airline, Origin ORDER BY revised_at DESC, correction_id DESC) = 1
),
merged AS (
  SELECT f.flight_date, f.IATA_Code_Marketing_Airline AS marketing_iata, f.Flight_Number_Marketing_Airline AS flight_number,
    f.Origin AS origin, f.Dest AS dest, f.IATA_Code_Operating_Airline AS operating_iata, nullif(trim(f.Tail_Number), '') AS tail_number,
    f.CRSDepTime AS crs_dep_time, if(c.action IS NULL, f.DepTime, c.DepTime) AS dep_time,
    if(c.action IS NULL, f.DepDelayMinutes, c.DepDelayMinutes) AS dep_delay_minutes, if(c.action IS NULL, f.ArrTime, c.ArrTime) AS arr_time,
    if(c.action IS NULL, f.ArrDelayMinutes, c.ArrDelayMinutes) AS arr_delay_minutes, if(c.action IS NULL, f.Cancelled, c.Cancelled) AS cancelled,
    if(c.action IS NULL, f.Diverted, c.Diverted) AS diverted, f.CRSElapsedTime AS crs_elapsed_time,
    if(c.action IS NULL, f.ActualElapsedTime, c.ActualElapsedTime) AS actual_elapsed_time, f.Distance AS distance
  FROM first_delivered f LEFT JOIN latest c USING (flight_date, IATA_Code_Marketing_Airline, Flight_Number_Marketing_Airline, Origin)
  WHERE c.action IS DISTINCT FROM 'delete'
)
SELECT * REPLACE (
  CASE WHEN dep_time = 2400 OR (dep_time >= 0 AND dep_time < 2400 AND dep_time = floor(dep_time) AND dep_time % 100 < 60) THEN dep_time END AS dep_time,
  CASE WHEN arr_time = 2400 OR (arr_time >= 0 AND arr_time < 2400 AND arr_time = floor(arr_time) AND arr_time % 100 < 60) THEN arr_time END AS arr_time,
  CASE WHEN actual_elapsed_time >= 0 THEN actual_elapsed_time END AS actual_elapsed_time)
FROM merged
