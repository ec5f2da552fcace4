"""Statistical models of riders, rides and stations, fitted with Spark."""
