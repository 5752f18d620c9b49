"""Window, aggregation, indicator and ranking operators over tick DataFrames."""
