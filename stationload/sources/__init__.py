"""Readers and writers for input tables, workbooks, the landing zone and versioned outputs."""
