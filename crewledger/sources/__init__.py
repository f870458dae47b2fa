"""Declared schemas, source tables and file formats for job input and output."""
