"""Review extraction from page snapshots: HTML parsing, cleaning, stop rules and monitoring."""
