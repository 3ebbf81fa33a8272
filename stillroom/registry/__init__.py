"""The model registry: an append-only log of events and the views computed from it."""
