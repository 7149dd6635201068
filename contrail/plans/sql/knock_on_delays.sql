-- Reference result of knock_on_delays, in DuckDB SQL over the raw tables.
WITH first_delivered AS (
  SELECT * FROM flight_records
  QUALIFY row_number() OVER (PARTITION BY FlightDate, IATA_Code_Marketing_Airline, Flight_Number_Marketing_Airline, Origin ORDER BY ingested_at) = 1
),
flown AS (
  SELECT *, trim(Tail_Number) AS tail, CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(FlightDate AS DATE) END AS day
  FROM first_delivered WHERE Cancelled IS NOT TRUE
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY tail, day ORDER BY CRSDepTime, IATA_Code_Marketing_Airline, Flight_Number_Marketing_Airline, Origin) AS n
  FROM flown WHERE tail <> '' AND day IS NOT NULL
),
linked AS (
  SELECT b.*, least(b.DepDelayMinutes, a.ArrDelayMinutes) AS carried
  FROM numbered b LEFT JOIN numbered a
    ON a.tail = b.tail AND a.day = b.day AND a.n = b.n - 1 AND a.Dest = b.Origin AND a.ArrDelayMinutes > 0 AND b.DepDelayMinutes > 0
),
marked AS (
  SELECT l.*, EXISTS (SELECT 1 FROM numbered a WHERE a.tail = l.tail AND a.day = l.day AND a.n = l.n - 1
    AND a.Dest = l.Origin AND a.ArrDelayMinutes > 0 AND l.DepDelayMinutes > 0) AS inherits FROM linked l
),
heads AS (SELECT h.*, lead(n) OVER (PARTITION BY tail, day ORDER BY n) AS next_head FROM marked h WHERE NOT inherits)
SELECT h.tail AS tail_number, h.day AS flight_date, h.IATA_Code_Marketing_Airline AS marketing_iata,
  h.Flight_Number_Marketing_Airline AS flight_number, h.Origin AS origin, h.ArrDelayMinutes AS first_delay_minutes,
  count(*) AS flights_hit, sum(m.carried) AS inherited_minutes
FROM heads h JOIN marked m ON m.tail = h.tail AND m.day = h.day AND m.n > h.n AND (h.next_head IS NULL OR m.n < h.next_head)
GROUP BY ALL
