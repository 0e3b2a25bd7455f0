"""orderlens: order analytics for a marketplace extract, on Apache Spark.

The package loads the nine marketplace tables into a validated snapshot and
answers reporting questions about orders, deliveries, sellers, products,
payments and reviews with the Spark DataFrame API.

Layout:
    schema      declared table specs (columns, types, limits, keys)
    sources/    reading tables, the CSV dialect, the database sink
    functions/  scalar column helpers (exact decimals, calendar, geo, names)
    operators/  shared relational steps (validation, ranking, rates)
    plans/      the query jobs, each a function of (spark, root)
    streaming/  file-stream jobs with saved progress
"""

__all__ = ["schema"]
