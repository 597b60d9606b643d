"""DataFrame operators on trips, drivers, zones and map features."""
