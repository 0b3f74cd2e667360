"""Spark ML jobs."""
