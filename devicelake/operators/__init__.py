"""DataFrame-to-DataFrame operators: upserts, reports, per-device sequences and models."""
