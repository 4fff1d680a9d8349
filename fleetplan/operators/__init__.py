"""Reusable relational building blocks: de-duplication, skew-safe joins, rule
evaluation, totals and cross-tabs, and bin packing."""
