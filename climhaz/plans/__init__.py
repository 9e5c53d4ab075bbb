"""End-to-end jobs. Each job takes a SparkSession and the folder holding the
raw tables (one ``<table>.parquet`` each) and returns a DataFrame; jobs that
publish tables also take an output folder, defaulting to the session's shared
output root."""
