SELECT * FROM stored_breadcrumbs
QUALIFY trip_id IS NULL OR tstamp IS NULL OR id = max(id) OVER (PARTITION BY trip_id, tstamp)
