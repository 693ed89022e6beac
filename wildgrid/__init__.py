"""Spatial overlay analytics for species ranges, protected areas and field records, on Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources`` readers and writers,
``plans`` the batch jobs built from them and ``streaming`` the streaming jobs.
"""

from wildgrid.session import build_session, prepare

__all__ = ["build_session", "prepare"]
