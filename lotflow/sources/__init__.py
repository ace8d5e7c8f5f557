"""Readers and writers for input tables, message files and the tables that the jobs maintain."""
