"""I/O for source tables, the SQL warehouse, log files and the date-partitioned lake."""
