SELECT * FROM breadcrumb_records
