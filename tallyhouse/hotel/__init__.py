"""Hotel business logic, implemented as DataFrame transformations."""
