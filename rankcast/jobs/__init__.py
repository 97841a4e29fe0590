"""Batch job entry points that read from input directories and write to output directories."""
