"""Readers for stored tables, CSV exports, ZIP archives and workbooks."""
