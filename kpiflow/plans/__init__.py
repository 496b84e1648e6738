"""The jobs: each takes a SparkSession and the raw-tables folder and returns a DataFrame."""
