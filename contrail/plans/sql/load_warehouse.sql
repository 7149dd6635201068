-- Reference result of load_warehouse, in DuckDB SQL over the raw tables.
SELECT table_name, column_name, CAST(ordinal AS INTEGER) AS ordinal, data_type FROM (VALUES
  ('dim_airport', 'airport_id', 1, 'string'),
  ('dim_airport', 'airport_code', 2, 'string'),
  ('dim_airport', 'city_name', 3, 'string'),
  ('dim_airport', 'state_name', 4, 'string'),
  ('dim_airport', 'country', 5, 'string'),
  ('dim_marketing_airline', 'marketing_airline_id', 1, 'string'),
  ('dim_marketing_airline', 'iata_code', 2, 'string'),
  ('dim_marketing_airline', 'airline_name', 3, 'string'),
  ('dim_operating_airline', 'operating_airline_id', 1, 'string'),
  ('dim_operating_airline', 'iata_code', 2, 'string'),
  ('dim_operating_airline', 'airline_name', 3, 'string'),
  ('dim_date', 'date_id', 1, 'string'),
  ('dim_date', 'flight_date', 2, 'date'),
  ('dim_date', 'year', 3, 'int'),
  ('dim_date', 'quarter', 4, 'int'),
  ('dim_date', 'month', 5, 'int'),
  ('dim_date', 'day_of_month', 6, 'int'),
  ('dim_date', 'week_of_year', 7, 'int'),
  ('dim_date', 'is_weekend', 8, 'boolean'),
  ('dim_time', 'time_id', 1, 'string'),
  ('dim_time', 'hour', 2, 'int'),
  ('dim_time', 'minute', 3, 'int'),
  ('dim_time', 'period_of_day', 4, 'string'),
  ('fact_flight', 'flight_id', 1, 'string'),
  ('fact_flight', 'date_id', 2, 'string'),
  ('fact_flight', 'departure_time_id', 3, 'string'),
  ('fact_flight', 'arrival_time_id', 4, 'string'),
  ('fact_flight', 'origin_airport_id', 5, 'string'),
  ('fact_flight', 'destination_airport_id', 6, 'string'),
  ('fact_flight', 'marketing_airline_id', 7, 'string'),
  ('fact_flight', 'operating_airline_id', 8, 'string'),
  ('fact_flight', 'tail_number', 9, 'string'),
  ('fact_flight', 'dep_delay_minutes', 10, 'double'),
  ('fact_flight', 'arr_delay_minutes', 11, 'double'),
  ('fact_flight', 'crs_elapsed_time', 12, 'double'),
  ('fact_flight', 'actual_elapsed_time', 13, 'double'),
  ('fact_flight', 'distance', 14, 'double'),
  ('fact_flight', 'status', 15, 'string'),
  ('fact_flight', 'flight_complexity_score', 16, 'double')
) t(table_name, column_name, ordinal, data_type)
