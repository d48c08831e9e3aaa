"""Airfare analytics and fare modelling on Apache Spark.

The package is organised the way a data team reads a Spark code base:

* ``functions``  - column expressions (parsers, feature rules, statistics helpers)
* ``sources``    - readers and writers (tables, request bodies, workbooks, history, reports, models)
* ``operators``  - ``DataFrame -> DataFrame`` building blocks (profiling, cleaning, analytics, ...)
* ``plans``      - whole jobs that read tables from a folder and compose operators
* ``streaming``  - Structured Streaming versions of the request jobs
"""

__version__ = "0.1.0"
