"""Spark ML integration for distillation: pipeline stages and fitted pipelines as teachers."""
