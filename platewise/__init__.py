"""Spark jobs for scraped restaurant reviews and the accounts of a login service."""
