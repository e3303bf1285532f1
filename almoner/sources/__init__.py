"""I/O for CSV files, workbooks, lookup tables, stored tables and scratch directories."""
