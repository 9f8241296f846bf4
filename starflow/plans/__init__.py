"""Core warehouse pipelines: the star schema, full loads and incremental maintenance."""
