"""Batch jobs.

Each job takes a SparkSession and the input table folder and returns a DataFrame. Jobs that write
output accept ``out_dir``, which defaults to a temporary folder kept for the application's lifetime.
Each ``*_sql`` module defines the corresponding jobs' expected results in DuckDB SQL, for testing.
"""
