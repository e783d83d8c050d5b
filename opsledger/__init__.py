"""opsledger: Spark jobs for operational data in files and event streams.

The package turns raw text files, CSV exports and keyed message topics into
typed tables, sets malformed input aside, and keeps running aggregates on
Structured Streaming. Every computation is a DataFrame-to-DataFrame function
built from Spark SQL expressions, so the same code serves batch tables and
streams.

Layout:

- ``functions``: column expressions for the parsing and formatting rules.
- ``sources``: readers for tables, text files, CSV and JSON exports.
- ``operators``: the sales, incident, weather and click computations.
- ``streaming``: replay of tables as arriving files, changelog sinks,
  versioned merge tables and checkpointed runs.
- ``plans``: ready-to-run jobs that take a Spark session and a folder of
  input tables and return their result.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
