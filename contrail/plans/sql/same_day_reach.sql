-- Reference result of same_day_reach, in DuckDB SQL over the raw tables: all journeys, flight by flight.
WITH RECURSIVE first_delivered AS (
  SELECT * FROM flight_records
  QUALIFY row_number() OVER (PARTITION BY FlightDate, IATA_Code_Marketing_Airline, Flight_Number_Marketing_Airline, Origin ORDER BY ingested_at) = 1
),
flights AS (
  SELECT DISTINCT try_cast(FlightDate AS DATE) AS day, Origin AS a, Dest AS b, (CRSDepTime // 100 * 60 + CRSDepTime % 100)::INTEGER AS leaves, (floor(ArrTime / 100) * 60 + ArrTime % 100)::INTEGER AS lands
  FROM first_delivered
  WHERE Cancelled IS NOT TRUE AND regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(FlightDate AS DATE) IS NOT NULL
    AND (CRSDepTime = 2400 OR CRSDepTime BETWEEN 0 AND 2359 AND CRSDepTime % 100 < 60)
    AND (ArrTime = 2400 OR ArrTime BETWEEN 0 AND 2359 AND ArrTime % 100 < 60 AND ArrTime = floor(ArrTime)) AND ArrTime >= CRSDepTime
),
journeys AS (
  SELECT day, a AS origin, b AS dest, lands, 1 AS n FROM flights
  UNION
  SELECT j.day, j.origin, f.b, f.lands, j.n + 1 FROM journeys j JOIN flights f ON f.day = j.day AND f.a = j.dest AND f.leaves >= j.lands + 45
)
SELECT day AS flight_date, origin, dest, min(lands)::INTEGER AS earliest_arrival, min(n)::INTEGER AS fewest_flights FROM journeys WHERE origin <> dest GROUP BY ALL
