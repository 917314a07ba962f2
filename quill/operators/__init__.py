"""DataFrame operators.  Each takes and returns DataFrames; the stateless
ones work unchanged on streaming input."""
