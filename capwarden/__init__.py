"""capwarden: a Spark-native warehouse for health-provider installed capacity.

The library turns two raw extracts of a public health-provider registry and its
installed-capacity dataset into an audited snowflake model: department,
municipality and provider dimensions, a capacity fact, a quarantine of
unmatched lines, post-load checks, a run log, reporting views and a data
dictionary.  Every step is a DataFrame transformation planned by Catalyst, so
the same code runs on a laptop and on a large cluster.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "warehouse", "specs", "session"]
