"""Reports on the raw data and extraction results.

Each report consists of a DataFrame transformation and a job that runs it on the raw tables in `data_dir`.
"""
