"""Readers and writers for tables, landed documents and feature files."""
