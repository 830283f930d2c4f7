"""DataFrame operators: decoding, validation, deduplication, rollups, catalog loads, pairs, sketches."""
