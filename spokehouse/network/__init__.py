"""Graph analyses of stations and locations for network planning."""
