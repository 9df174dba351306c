"""Ingest downloaded workbooks into the raw tables: landing, the quarterly and monthly feeds, loading and exports."""
