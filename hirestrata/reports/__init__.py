"""Reports on the lakehouse layers. Each report takes DataFrames and returns a DataFrame."""
