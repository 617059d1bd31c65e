"""Reports on the silver and gold layers. Each takes DataFrames and returns a DataFrame."""
