"""Visitor segmentation and purchase prediction from e-commerce event logs, built on Apache Spark."""

from footfall.settings import Settings

__all__ = ["Settings"]
__version__ = "0.1.0"
