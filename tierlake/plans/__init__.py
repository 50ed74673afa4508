"""Jobs and queries for the taxi-trip data set, composed from the operators."""
