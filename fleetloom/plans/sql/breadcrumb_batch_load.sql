SELECT * EXCLUDE (seq) FROM new_breadcrumbs
