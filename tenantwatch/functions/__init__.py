"""Lookup data and Column expressions."""
