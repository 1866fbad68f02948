"""Idempotent batch jobs. Each reads the stored output of an upstream job."""
