"""A PySpark warehouse for a food-delivery business: from JSON staging to payouts."""

__version__ = "0.1.0"
