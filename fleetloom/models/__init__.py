"""Models trained on the loaded GPS tracks. Each is a set of Spark tables applied through joins."""
