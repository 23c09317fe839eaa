"""Passenger demand and crowding analytics for rail stations, on Apache Spark."""

__version__ = "0.1.0"
