"""Read-only analyses of the store and its input files. Each takes DataFrames and returns a DataFrame."""
