"""Whole jobs: the layered tables and the analytical reports built on them."""
