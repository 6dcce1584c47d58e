"""trellis: course-catalogue extraction and synchronisation on Spark.

The package turns curriculum sources (periods, curriculum objects, hierarchy
placements and teaching formats) into interchange extracts, and merges those
extracts into the keyed tables of a downstream scheduling application.
Every step is a set-based DataFrame plan.
"""

from trellis.settings import DEFAULT_AS_OF, DEFAULT_LOAD_TS, LoadParams

__all__ = ["DEFAULT_AS_OF", "DEFAULT_LOAD_TS", "LoadParams"]
