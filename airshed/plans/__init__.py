"""Analyses and reports built from the operators, and jobs that run them."""
