"""tallystar: sales analytics and a star-schema warehouse written as Spark jobs.

The package is organised by what each layer does:

* ``sources``   typed readers for the finance source tables and writers for
                versioned, range-partitioned, clustered and bucketed tables.
* ``functions`` column expressions with fixed semantics (exact money, rounding
                half away from zero, calendar parts, index-friendly predicates).
* ``operators`` reusable DataFrame operators: distributed numbering and ranks,
                top-N per group, apply, de-duplication, sampling, upsert, checks.
* ``plans``     the reports, warehouse builders, loads and refreshes.
* ``streaming`` Structured Streaming forms of the nightly merge and the order
                margin report.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
