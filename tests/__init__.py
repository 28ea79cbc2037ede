"""Tests for the library. All telemetry they generate is synthetic."""
