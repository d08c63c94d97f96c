"""shoplens: e-commerce clickstream analytics as Spark DataFrame jobs.

The package turns a shop's action log (searches, clicks, orders and payments),
its user, city and product dimensions and an ad-click message topic into
reports: leading categories and products, the busiest sessions per category,
page-to-page conversion, per-area product rankings with a city breakdown,
data-quality checks and streaming ad-click counts.

Every operator is a function from DataFrames to a DataFrame built from Spark
built-ins, so Catalyst plans it and adaptive query execution re-plans it at
run time.  Layout:

- ``sources``   readers bound to the fixed schemas, catalog/JDBC sinks
- ``functions`` reusable ``Column`` expressions (action kinds, id lists, time
  parsing, percent text, keyword normalisation)
- ``operators`` the reports and checks, one module per subject
- ``streaming`` Structured Streaming jobs over the ad topic and the action log
- ``plans``     multi-step jobs that read, compute and write tables
"""

__all__ = ["schemas", "session"]
