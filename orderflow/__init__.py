"""orderflow: batch and streaming jobs for an online shop's orders and click streams, on Spark."""

__version__ = "0.1.0"
