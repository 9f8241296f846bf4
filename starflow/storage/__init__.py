"""Storage layer: warehouse tables and scratch space for intermediate results."""
