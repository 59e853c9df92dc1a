"""End-to-end analyses, reports, the query catalogue and model jobs."""
