-- Reference result of cleaning_null_report, in DuckDB SQL over the raw tables.
WITH fx AS (
  SELECT CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(FlightDate AS DATE) END AS d,
         CASE WHEN DepTime = floor(DepTime) AND ((DepTime >= 0 AND DepTime < 2400 AND DepTime % 100 < 60) OR DepTime = 2400) THEN CAST(floor(DepTime / 100) AS INTEGER) END AS dh, CASE WHEN ArrTime = floor(ArrTime) AND ((ArrTime >= 0 AND ArrTime < 2400 AND ArrTime % 100 < 60) OR ArrTime = 2400) THEN CAST(floor(ArrTime / 100) AS INTEGER) END AS ah,
         Origin, Dest, IATA_Code_Marketing_Airline AS mk, IATA_Code_Operating_Airline AS op, Tail_Number,
         DepDelayMinutes, ArrDelayMinutes, CRSElapsedTime, ActualElapsedTime, Distance,
         Distance * 1.60934 / 1000.0 + DepDelayMinutes / 30.0 AS score
  FROM flight_records
),
stages AS (
  SELECT 'before' AS stage, * FROM fx
  UNION ALL
  SELECT 'after', d, dh, ah, Origin, Dest, mk, op, coalesce(Tail_Number, 'UNKNOWN'), DepDelayMinutes, ArrDelayMinutes,
         CRSElapsedTime, ActualElapsedTime, Distance, score
  FROM fx WHERE dh IS NOT NULL AND ah IS NOT NULL AND DepDelayMinutes IS NOT NULL AND ArrDelayMinutes IS NOT NULL
    AND CRSElapsedTime IS NOT NULL AND ActualElapsedTime IS NOT NULL AND score IS NOT NULL
),
c AS (
  SELECT stage, 'flight_id' AS column_name, CAST(0 AS BIGINT) AS missing_count, count(*) AS n FROM stages GROUP BY stage
  UNION ALL SELECT stage, 'date_id' AS column_name, CAST(count_if(d IS NULL) AS BIGINT) AS missing_count, count(*) AS n FROM stages GROUP BY stage
  UNION ALL SELECT stage, 'departure_time_id' AS column_name, CAST(count_if(dh IS NULL) AS BIGINT) AS missing_count, count(*) AS n FROM stages GROUP BY stage
  UNION ALL SELECT stage, 'arrival_time_id' AS column_name, CAST(count_if(ah IS NULL) AS BIGINT) AS missing_count, count(*) AS n FROM stages GROUP BY stage
  UNION ALL SELECT stage, 'origin_airport_id' AS column_name, CAST(count_if(Origin IS NULL) AS BIGINT) AS missing_count, count(*) AS n FROM stages GROUP BY stage
  UNION ALL SELECT stage, 'destination_airport_id' AS column_name, CAST(count_if(Dest IS NULL) AS BIGINT) AS missing_count, count(*) AS n FROM stages GROUP BY stage
  UNION ALL SELECT stage, 'marketing_airline_id' AS column_name, CAST(count_if(mk IS NULL) AS BIGINT) AS missing_count, count(*) AS n FROM stages GROUP BY stage
  UNION ALL SELECT stage, 'operating_airline_id' AS column_name, CAST(count_if(op IS NULL) AS BIGINT) AS missing_count, count(*) AS n FROM stages GROUP BY stage
  UNION ALL SELECT stage, 'tail_number' AS column_name, CAST(count_if(Tail_Number IS NULL) AS BIGINT) AS missing_count, count(*) AS n FROM stages GROUP BY stage
  UNION ALL SELECT stage, 'dep_delay_minutes' AS column_name, CAST(count_if(DepDelayMinutes IS NULL) AS BIGINT) AS missing_count, count(*) AS n FROM stages GROUP BY stage
  UNION ALL SELECT stage, 'arr_delay_minutes' AS column_name, CAST(count_if(ArrDelayMinutes IS NULL) AS BIGINT) AS missing_count, count(*) AS n FROM stages GROUP BY stage
  UNION ALL SELECT stage, 'crs_elapsed_time' AS column_name, CAST(count_if(CRSElapsedTime IS NULL) AS BIGINT) AS missing_count, count(*) AS n FROM stages GROUP BY stage
  UNION ALL SELECT stage, 'actual_elapsed_time' AS column_name, CAST(count_if(ActualElapsedTime IS NULL) AS BIGINT) AS missing_count, count(*) AS n FROM stages GROUP BY stage
  UNION ALL SELECT stage, 'distance' AS column_name, CAST(count_if(Distance IS NULL) AS BIGINT) AS missing_count, count(*) AS n FROM stages GROUP BY stage
  UNION ALL SELECT stage, 'status' AS column_name, CAST(0 AS BIGINT) AS missing_count, count(*) AS n FROM stages GROUP BY stage
  UNION ALL SELECT stage, 'flight_complexity_score' AS column_name, CAST(count_if(score IS NULL) AS BIGINT) AS missing_count, count(*) AS n FROM stages GROUP BY stage
)
SELECT stage, column_name, missing_count, CASE WHEN CAST(n AS DOUBLE) > 0 THEN sign(CAST(100.0 * (missing_count) AS DOUBLE)) * floor((200.0 * abs(CAST(100.0 * (missing_count) AS DOUBLE)) + CAST(n AS DOUBLE)) / (2.0 * CAST(n AS DOUBLE))) / 100.0 END AS missing_pct FROM c
