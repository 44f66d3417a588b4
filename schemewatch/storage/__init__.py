"""Parquet tables under one root folder, written so that any job can be restarted."""
