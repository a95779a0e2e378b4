"""polestat: paleomagnetic pole compilation analytics on Spark."""

__version__ = "0.1.0"
