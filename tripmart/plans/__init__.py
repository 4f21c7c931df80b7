"""Composed plans: the warehouse layers, build and backfill jobs, reports and model jobs."""
