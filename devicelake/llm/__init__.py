"""Operators that turn a crawl into training data: deduplication, filters, mixing, encoding."""
