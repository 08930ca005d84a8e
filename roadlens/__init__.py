"""roadlens: Spark jobs for road speed-limit objects and road incidents.

The package turns landed API responses and delivered incident CSV files into typed
tables, validates them, and reports incidents per year, road category, county and
road link. Everything runs as DataFrame / Spark SQL plans so the same jobs scale from
a laptop to a cluster.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
