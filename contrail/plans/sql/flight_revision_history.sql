-- Reference result of flight_revision_history, in DuckDB SQL over the raw tables.
WITH first_delivered AS (
  SELECT * FROM flight_records
  QUALIFY row_number() OVER (PARTITION BY FlightDate, IATA_Code_Marketing_Airline, Flight_Number_Marketing_Airline, Origin ORDER BY ingested_at) = 1
),
events AS (
  SELECT FlightDate, IATA_Code_Marketing_Airline, Flight_Number_Marketing_Airline, Origin, ingested_at AS valid_from, NULL::TIMESTAMPTZ AS revised_at, NULL::BIGINT AS correction_id, 'update' AS action,
    DepTime, DepDelayMinutes, ArrTime, ArrDelayMinutes, Cancelled, Diverted, ActualElapsedTime FROM first_delivered
  UNION ALL
  SELECT FlightDate, IATA_Code_Marketing_Airline, Flight_Number_Marketing_Airline, Origin, greatest(c.revised_at, f.delivered), c.revised_at, c.correction_id, c.action,
    DepTime, DepDelayMinutes, ArrTime, ArrDelayMinutes, Cancelled, Diverted, ActualElapsedTime
  FROM (SELECT DISTINCT * FROM flight_corrections) c JOIN (SELECT FlightDate, IATA_Code_Marketing_Airline, Flight_Number_Marketing_Airline, Origin, ingested_at AS delivered FROM first_delivered) f
    USING (FlightDate, IATA_Code_Marketing_Airline, Flight_Number_Marketing_Airline, Origin)
),
counted AS (
  SELECT * FROM events
  QUALIFY row_number() OVER (PARTITION BY FlightDate, IATA_Code_Marketing_Airline, Flight_Number_Marketing_Airline, Origin, valid_from ORDER BY revised_at DESC NULLS LAST, correction_id DESC NULLS LAST) = 1
),
spans AS (SELECT *, lead(valid_from) OVER (PARTITION BY FlightDate, IATA_Code_Marketing_Airline, Flight_Number_Marketing_Airline, Origin ORDER BY valid_from) AS valid_to FROM counted)
SELECT FlightDate, IATA_Code_Marketing_Airline, Flight_Number_Marketing_Airline, Origin, valid_from, valid_to, correction_id, DepTime, DepDelayMinutes, ArrTime, ArrDelayMinutes, Cancelled, Diverted, ActualElapsedTime FROM spans WHERE action <> 'delete'
