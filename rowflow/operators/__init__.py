"""Reusable DataFrame operators: filters, lookups, aggregates, top-k and
samples, de-duplication, record comparison, user-function wrappers and merges."""
