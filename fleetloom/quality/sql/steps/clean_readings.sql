SELECT * FROM judged_readings WHERE rule IS NULL
