"""tunelake: listening-history analytics on Spark.

The library loads one or many listeners' play events with artist and track
metadata, deduplicates and enriches them, derives a genre vocabulary from tag
co-occurrence, and answers dashboard questions (plays and hours per month,
genre share, top artists and tracks, artist transitions).  Every job is a
plain ``DataFrame -> DataFrame`` function; the ``run_*`` functions in
``tunelake.plans`` and ``tunelake.streaming`` load the stored tables from a
folder and call them.
"""

__version__ = "0.1.0"
