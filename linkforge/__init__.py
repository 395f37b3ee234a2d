"""linkforge: a short-link registry maintained with Spark DataFrames.

The library shortens URLs in bulk (validate, normalise, check liveness, reuse
known codes, allocate unique codes for new targets, append to the registry)
and resolves request logs (route each request, look codes up, build redirect
locations), as batch jobs and as Structured Streaming queries.  Reports and
bounded-memory sketches over the request and submission logs sit on top.
"""

__all__ = ["schemas", "session"]
