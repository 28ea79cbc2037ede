"""Orchestration for building and validating the warehouse and resuming interrupted runs."""
