"""A PySpark lakehouse for brokerage portfolio snapshots.

API responses land as JSON lines (bronze), are flattened into typed snapshots (silver) and become
a daily star schema (gold). Reports, models and streaming jobs are built on the same operators.
"""

__version__ = "0.1.0"
