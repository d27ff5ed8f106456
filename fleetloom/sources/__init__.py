"""Data sources and sinks: feeds, pages, topics, tables and databases."""
