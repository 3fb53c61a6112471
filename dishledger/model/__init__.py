"""Business rules for the dimensions, facts and marts, implemented as DataFrame transformations."""
