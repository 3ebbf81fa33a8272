"""Read input tables and write results on any Hadoop-compatible file system."""
