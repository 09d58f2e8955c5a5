"""Batch jobs that transform raw records into output tables.

Each job takes a SparkSession and `data_dir`, the folder of raw Parquet tables, and returns its result.
Jobs that write output also take `output_dir`, which defaults to a scratch folder.
"""
