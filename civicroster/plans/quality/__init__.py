"""Data quality reports on the records that a load would drop, modify or fail on."""
