"""Reports and jobs, each a function of (spark, data folder)."""
