"""Readers and writers for load tables, telemetry readings, events and page views."""
