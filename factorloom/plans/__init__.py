"""Batch jobs. Each takes paths, runs operators, writes its outputs and returns the primary one."""
