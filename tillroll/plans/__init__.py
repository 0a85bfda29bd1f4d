"""Logical plans of the reports, marts and audits, written against the star schema."""
