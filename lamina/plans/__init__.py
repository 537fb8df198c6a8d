"""The retail jobs: bronze, silver and gold layers, API ingestion, reports and the day-by-day runner."""
