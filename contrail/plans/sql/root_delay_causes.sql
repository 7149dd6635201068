-- Reference result of root_delay_causes, in DuckDB SQL over the raw tables: flights are followed one after the other.
WITH RECURSIVE first_delivered AS (
  SELECT * FROM flight_records
  QUALIFY row_number() OVER (PARTITION BY FlightDate, IATA_Code_Marketing_Airline, Flight_Number_Marketing_Airline, Origin ORDER BY ingested_at) = 1
),
reports AS (
  SELECT FlightDate, IATA_Code_Marketing_Airline, Flight_Number_Marketing_Airline, Origin, report_id,
    CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN year(try_cast(FlightDate AS DATE)) END AS year,
    coalesce(CarrierDelay, 0) AS c, coalesce(WeatherDelay, 0) AS w, coalesce(NASDelay, 0) AS a, coalesce(SecurityDelay, 0) AS s, coalesce(LateAircraftDelay, 0) AS l
  FROM (SELECT DISTINCT * FROM delay_causes)
  QUALIFY row_number() OVER (PARTITION BY FlightDate, IATA_Code_Marketing_Airline, Flight_Number_Marketing_Airline, Origin ORDER BY report_id) = 1
),
flown AS (
  SELECT *, trim(Tail_Number) AS tail, CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(FlightDate AS DATE) END AS day
  FROM first_delivered WHERE Cancelled IS NOT TRUE
),
numbered AS (
  SELECT f.*, row_number() OVER (PARTITION BY tail, day ORDER BY CRSDepTime, f.IATA_Code_Marketing_Airline, f.Flight_Number_Marketing_Airline, f.Origin) AS n, r.report_id, r.c, r.w, r.a, r.s, r.l
  FROM flown f LEFT JOIN reports r USING (FlightDate, IATA_Code_Marketing_Airline, Flight_Number_Marketing_Airline, Origin) WHERE tail <> '' AND day IS NOT NULL
),
steps AS (
  SELECT b.tail, b.day, b.n, b.report_id, b.c, b.w, b.a, b.s, b.l,
    coalesce(p.Dest = b.Origin AND p.ArrDelayMinutes > 0 AND b.DepDelayMinutes > 0 AND p.c + p.w + p.a + p.s + p.l > 0 AND b.report_id IS NOT NULL, false) AS passed_on
  FROM numbered b LEFT JOIN numbered p ON p.tail = b.tail AND p.day = b.day AND p.n = b.n - 1
),
roots AS (
  SELECT tail, day, n, report_id, c, w, a, s, l FROM steps WHERE NOT passed_on AND report_id IS NOT NULL
  UNION ALL
  SELECT x.tail, x.day, x.n, x.report_id, x.c + x.l * r.c / (r.c + r.w + r.a + r.s + r.l), x.w + x.l * r.w / (r.c + r.w + r.a + r.s + r.l),
    x.a + x.l * r.a / (r.c + r.w + r.a + r.s + r.l), x.s + x.l * r.s / (r.c + r.w + r.a + r.s + r.l), x.l * r.l / (r.c + r.w + r.a + r.s + r.l)
  FROM roots r JOIN steps x ON x.tail = r.tail AND x.day = r.day AND x.n = r.n + 1 AND x.passed_on
),
both_sums AS (
  SELECT r.year, r.c, r.w, r.a, r.s, r.l, coalesce(t.c, r.c) AS rc, coalesce(t.w, r.w) AS rw, coalesce(t.a, r.a) AS ra, coalesce(t.s, r.s) AS rs, coalesce(t.l, r.l) AS rl
  FROM reports r LEFT JOIN roots t USING (report_id)
)
SELECT year::INTEGER AS year, 'carrier' AS cause, sum(c)::DOUBLE AS reported_minutes, sum(rc) AS root_minutes FROM both_sums GROUP BY year
UNION ALL SELECT year::INTEGER, 'weather', sum(w), sum(rw) FROM both_sums GROUP BY year
UNION ALL SELECT year::INTEGER, 'airspace', sum(a), sum(ra) FROM both_sums GROUP BY year
UNION ALL SELECT year::INTEGER, 'security', sum(s), sum(rs) FROM both_sums GROUP BY year
UNION ALL SELECT year::INTEGER, 'late_aircraft', sum(l), sum(rl) FROM both_sums GROUP BY year
