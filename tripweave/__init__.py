"""Curation of trip-event tables on Spark: drifted raw files to bronze, silver and reports."""
