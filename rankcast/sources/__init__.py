"""Readers and writers for tables, CSV exports, reports and model packages."""
