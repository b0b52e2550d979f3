"""Jobs composed from the operators: extract, load, the daily run, and the query catalog."""
