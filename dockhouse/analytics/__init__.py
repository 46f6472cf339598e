"""Reports and models for trips, weather and orders, implemented as DataFrame transformations."""
