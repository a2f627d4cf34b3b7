"""Structured Streaming jobs. Each stores its checkpoint and output in one directory and resumes from it on restart."""
