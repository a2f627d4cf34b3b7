"""Batch jobs that write to stored tables and are safe to rerun or resume."""
