"""ledgerlake: annual-report (10-K) filings as Spark DataFrame jobs.

The package turns filing files, inline-XBRL pages and extraction replies into
four stored tables (documents, income statements, balance sheets, cash flows),
and computes the report metrics over them: revenue growth, net margin, changes
in assets and liabilities, cash-flow share of revenue, a liquidity indicator and
billion-dollar averages.

Layout:

* ``sources``   explicit-schema readers and the writers (tables, snapshots, exports)
* ``functions`` column expressions shared by the operators
* ``operators`` DataFrame -> DataFrame building blocks
* ``plans``     composite batch jobs (loads, report, reconciliation)
* ``streaming`` Structured Streaming versions of the loads
* ``jobs``      one function per named job, taking ``(spark, root)``
"""

__version__ = "0.1.0"
