"""Playmart: a warehouse for video-game telemetry, written as PySpark jobs."""

__version__ = "0.1.0"
