"""Jobs: each function takes (spark, data folder) and returns a DataFrame."""
