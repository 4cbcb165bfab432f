"""Structured Streaming jobs over the switches' deliveries."""
