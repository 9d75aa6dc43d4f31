"""Proximity (contact) analytics on large tables of 2-D points, as Spark DataFrame jobs."""
