"""Readers and writers: input tables, CSV and JSON files, uploads, reports and keyed stores."""
