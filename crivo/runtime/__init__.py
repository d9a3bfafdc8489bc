"""Cluster runtime utilities: shared storage, tuning settings and skew-resistant joins."""
