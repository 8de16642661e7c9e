"""Analytical queries on payments, implemented as DataFrame transformations."""
