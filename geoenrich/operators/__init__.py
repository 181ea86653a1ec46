"""DataFrame transformations: cleaning, enrichment, weather payloads and logs, HTML tables, labels, models."""
