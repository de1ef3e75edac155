"""Movie-ratings analytics on Spark.

Typed, validated ingest of movies, ratings, links and tags; a derived user
dimension; saved reports run by name; and a library of rating analytics, all
expressed as DataFrame and Spark SQL plans that scale across a cluster.
"""

__all__ = ["schemas", "session"]
