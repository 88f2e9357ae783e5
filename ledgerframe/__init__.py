"""ledgerframe: a personal-finance transactions warehouse on Apache Spark.

The package loads raw bank transactions and accounts, models them as a star
schema (date, merchant and account dimensions around a transaction fact),
checks the schema's integrity and answers spending questions: rankings,
period-over-period trends, running totals, percentiles and tiers.  Every job
is a composition of DataFrame operators, so Catalyst plans it and the work
runs on the executors.

Layout:
    schemas     declared table schemas and the warehouse's calendar span
    session     session settings and the shared folders jobs write into
    sources     table readers, CSV import/export and landed-file parsing
    functions   column expressions: money rounding, exact ratios, calendar parts
    operators   reusable distributed operators: numbering, ranking, broadcast checks
    plans       the warehouse model, integrity checks, reports and generators
    streaming   Structured Streaming versions of the load and report jobs
    jobs        one entry function per job, taking (spark, tables_dir)
"""

__version__ = "0.1.0"
