"""Ingestion and export jobs, and directory-based state storage."""
