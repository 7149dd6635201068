"""Preparation of language-model training data, each step one Spark job."""
