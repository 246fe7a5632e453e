"""Validation rules, data quality gates and feed health reports."""
