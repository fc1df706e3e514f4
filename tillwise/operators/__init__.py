"""DataFrame transformations that can be chained with ``DataFrame.transform``.

By convention, a ``raw`` argument has the twelve fields as strings, ``transactions`` has them typed,
and ``sales`` has the clean schema, which adds calendar and margin columns.
"""
