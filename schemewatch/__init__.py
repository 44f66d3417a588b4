"""Validate, stage, score and publish the returns that pension schemes file with their supervisor."""

__version__ = "0.1.0"
