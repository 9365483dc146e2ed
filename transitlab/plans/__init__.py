"""End-to-end jobs. Each job function takes a session and a data folder holding
one ``<table>.parquet`` per table, and returns its result as a DataFrame."""
