-- Reference result of export_table_csv, in DuckDB SQL over the raw tables.
SELECT CAST(count(*) AS BIGINT) AS row_count FROM flight_records
