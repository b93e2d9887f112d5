"""Readers and writers with explicit schemas for the log, the panel and the modelling rows."""
