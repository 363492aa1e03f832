"""Maintenance and analysis of reviews saved by previous crawl runs."""
