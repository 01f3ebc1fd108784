"""Jobs: each takes a SparkSession and the folder of source tables and returns a DataFrame."""
