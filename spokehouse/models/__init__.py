"""Star schema models: staging, the trip fact table, its dimensions, three data marts and their reports."""
