"""DataFrame-to-DataFrame building blocks: cleaning, the star schema, generic
profiling and distributed exact quantiles."""
