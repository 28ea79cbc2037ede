"""Models fitted to the telemetry: predictions, segments, ratings and release effects."""
