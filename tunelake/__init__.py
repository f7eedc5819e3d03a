"""tunelake: listening analytics for many listeners on Spark.

Landed top-list response pages, audio-feature records and a play log become
typed tables (tracks, artists, recently played), which feed taste rankings,
feature profiles, activity grids and MLlib mood clustering. Every operator is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions.
"""

__version__ = "0.1.0"
