"""Audits and business reports implemented as DataFrame transformations."""
