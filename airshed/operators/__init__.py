"""Reusable DataFrame operators.

Operators take column names as parameters and know nothing about air
quality; the analyses in ``airshed.plans`` supply the domain defaults.  No
operator collects, caches or changes session settings.
"""
