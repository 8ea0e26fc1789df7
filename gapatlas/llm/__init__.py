"""Preparation of text and vectors for model training, as Spark jobs."""
