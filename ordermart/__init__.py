"""ordermart: marketplace order analytics as Spark DataFrame jobs.

The library takes the raw exports of a marketplace (orders, customers,
sellers, products, items, payments, reviews, geolocation), profiles and
checks them, flags anomalies without dropping rows, models them as a star
schema with an order fact and a line-item fact, and evaluates revenue,
delivery, review and repeat-customer measures for any slice, including
year-to-date and prior-year comparisons.

Subpackages:

- ``sources``   table schemas, raw readers, CSV and warehouse sinks
- ``functions`` column expressions (time parsing, day counts, labels,
                blank-aware arithmetic)
- ``operators`` DataFrame-to-DataFrame building blocks (cleaning, star
                schema, profiling and data-quality checks, sketches)
- ``plans``     end-to-end jobs over a folder of raw tables (analytical
                queries, measures, report datasets, refresh jobs)
- ``streaming`` Structured Streaming and incremental-merge jobs
"""

__version__ = "0.1.0"
