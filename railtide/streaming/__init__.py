"""Streaming jobs. They share their transformations with the batch jobs and produce the same results."""
