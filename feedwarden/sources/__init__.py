"""Readers for tables, raw monthly files and landing folders."""
