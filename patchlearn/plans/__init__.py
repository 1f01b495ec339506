"""Jobs: each takes a SparkSession and the folder of input tables and returns
the result DataFrame (writing result tables where the job calls for it)."""
