"""Readers for the inputs: line and message tables, text, CSV and JSON files."""
