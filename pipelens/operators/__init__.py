"""Reusable DataFrame operators: lookups, ranks, sequences, bands and hierarchies."""
