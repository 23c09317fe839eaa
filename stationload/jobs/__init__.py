"""Batch jobs that read from input paths and write to output paths. Run with `python -m stationload`."""
