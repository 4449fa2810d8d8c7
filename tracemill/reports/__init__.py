"""Reports on machines, load, tasks, jobs and data quality. Each takes a SparkSession and a data root."""
