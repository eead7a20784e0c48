"""Identifier reconciliation on Spark.

The package reconciles a feed of external identifiers against a cross-reference
registry: it matches feed IDs to registry objects ignoring case, reports IDs that
are unmatched or ambiguous, turns the remaining IDs into registry rows with
consecutive keys, and replaces one namespace of the registry with those rows
behind two gates (an empty feed and an empty result both stop the refresh).

Layout:

- ``functions``: column expressions (ID folding, validity, splitting, report and
  bulk-file formatting).
- ``sources``: table scans with declared schemas, text and XML sources and sinks,
  and the partitioned registry table.
- ``operators``: DataFrame-to-DataFrame steps (scope, matching rules, keys, rows,
  registry and feed checks, graph components, sketches).
- ``plans``: the jobs a data team runs, each taking a SparkSession and the folder
  that holds the input tables.
- ``streaming``: Structured Streaming variants of the feed and response jobs.
"""

from xrefspark.config import LoadConfig

__all__ = ["LoadConfig"]
