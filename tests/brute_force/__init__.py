"""Brute-force reference implementations of the JSON and HTML queries, built on the standard library's parsers."""
