"""Operators that clean, describe, pack and split text corpora for model training."""
