"""Structured Streaming jobs on the live feed. Each resumes from the checkpoint in its own directory on restart."""
