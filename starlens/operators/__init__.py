"""General DataFrame operators. Each takes DataFrames and column names, returns a lazy
DataFrame and never collects rows to the driver."""
