"""Batch jobs and reports, one package per domain.

Each package has DataFrame transformations, jobs that write their results to a
:class:`~statloom.sources.warehouse.Warehouse`, and predefined queries that take
``(spark, data_dir)`` and read their input tables from that directory.
"""
