"""Reusable table operators: size-checked lookups, two-sided records, measures, checks."""
