"""Data quality: check definitions, failure reporting and quarantine of invalid rows."""
