"""Jobs that validate rows and load them into tables."""
