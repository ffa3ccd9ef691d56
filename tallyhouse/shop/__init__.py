"""The shop's business rules, implemented as DataFrame transformations."""
