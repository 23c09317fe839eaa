"""Crowding levels and travel recommendations from measured demand and per-station thresholds."""
