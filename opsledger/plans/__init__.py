"""Ready-to-run jobs: each takes a Spark session and the folder holding the
input tables, runs the whole job (writing its outputs and state under the
session's working folder) and returns its main result as a DataFrame.

Modules: ``sales_jobs``, ``incident_jobs``, ``weather_jobs``, ``click_jobs``.
Next to them, ``<job>.sql`` files state several results in plain SQL over
the input tables; the test suite runs them in DuckDB and compares.
"""
