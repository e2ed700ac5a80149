"""Structured Streaming jobs. Each resumes from a checkpoint stored alongside its output."""
