"""papertrail: a PySpark engine for scholarly-metadata landings.

It turns landed catalogue pages, author and venue detail fetches and DOI
registry responses into normalized warehouse tables with DataFrame
operations only: parse, explode, reduce by key, join and write.
"""

__version__ = "0.1.0"
