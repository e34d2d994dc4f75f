"""Batch jobs that maintain stored tables: the bronze, silver and gold refresh and related incremental jobs."""
