"""Batch jobs that read input paths, apply operators and write to an output directory."""
