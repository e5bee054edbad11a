"""Batch jobs: each function takes data locations, writes its outputs and is safe to rerun."""
