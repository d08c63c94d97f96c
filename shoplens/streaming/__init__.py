"""Structured Streaming jobs over the ad-click topic and the action log."""
