"""Jobs over a folder of raw tables: the model, analytical queries, profiling
and checks, measures, dashboard datasets, approximate profiles and writing jobs."""
