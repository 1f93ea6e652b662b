"""Operators over DataFrames: records, lookups, outcomes, objects and reports."""
