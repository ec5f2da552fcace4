"""Trip analytics beyond the three marts. ``trips`` always refers to the trip fact table, materialized or not."""
