"""Data quality checks for records dropped by the load and for errors or omissions in reports."""
