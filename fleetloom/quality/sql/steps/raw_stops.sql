SELECT * FROM stop_records
