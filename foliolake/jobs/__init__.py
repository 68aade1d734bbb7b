"""Batch jobs that write to a lake. Each can be rerun after a failure at any point."""
