"""Warehouse jobs, run on a schedule or manually."""
