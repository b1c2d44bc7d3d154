"""DataFrame operators of the reconciliation: selection, attribution, aggregation, layout, checks."""
