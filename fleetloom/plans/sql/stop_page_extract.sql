SELECT * EXCLUDE (fault) FROM judged_page_trips WHERE fault IS NULL
