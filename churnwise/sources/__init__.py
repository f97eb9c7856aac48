"""Readers, request parsing and writers for the churn tables."""
