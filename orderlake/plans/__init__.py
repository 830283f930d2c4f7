"""Report plans over the stored order facts, dimensions and rollup."""
