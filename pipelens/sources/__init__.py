"""Readers and writers for the sales exports and the loaded tables."""
