"""Pipelines that combine discovery, pagination, enrichment, normalization and deduplication."""
