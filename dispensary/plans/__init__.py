"""Reports, dashboard datasets and whole-warehouse runs, as lazy DataFrames."""
