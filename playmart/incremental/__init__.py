"""Incremental updates to stored tables from deliveries of new, late and corrected records."""
