"""DataFrame → DataFrame operators: parsing, upserts, order assembly and metrics."""
