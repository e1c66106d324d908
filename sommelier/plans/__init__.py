"""Jobs and reports: each takes a Spark session and a data folder."""
