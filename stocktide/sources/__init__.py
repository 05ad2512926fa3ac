"""File I/O for the shop's source tables, CSV exports and scratch storage."""
