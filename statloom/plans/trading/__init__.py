"""Queries on the trading database, and jobs that build, update and validate it.

Foreign keys are declared but not enforced, so any of them can be null or reference a missing row.
String comparisons are exact, and an empty string is distinct from null.

Orders can be skewed by customer, and order lines by product. Fact tables are therefore aggregated
before joining where possible. Otherwise they go on the left side of an inner or left join, where
adaptive query execution can split skewed partitions.
"""
