"""Structured Streaming jobs that keep the staging tables, totals and scores up to date as data arrives."""
