"""Column expressions for CPE names, versions, text, timestamps, JSON and configuration trees."""
