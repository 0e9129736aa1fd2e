"""Readers for tables, text files and models, and atomic writers for job output."""
