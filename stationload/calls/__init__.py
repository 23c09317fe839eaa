"""Bulk parsing, validation, station resolution and scoring of crowding service request logs.

An invalid request never fails a job. Its row is kept and flagged with an `error_code`.
"""
