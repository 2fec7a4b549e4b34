"""Indicator ETL, table profiling and relational jobs on PySpark.

* ``functions``: column expressions for HTML, JSON, text and numbers.
* ``operators``: generic, table-agnostic DataFrame transformations.
* ``sources``: readers and writers for tables, CSV files, snapshots and stage logs.
* ``plans``: batch jobs and reports, one package per domain.
* ``streaming``: jobs that incrementally update a stored table as files arrive.
"""

__version__ = "0.1.0"
