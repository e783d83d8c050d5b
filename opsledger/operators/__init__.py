"""DataFrame-to-DataFrame computations for sales, incidents, weather and clicks.

Each function takes and returns DataFrames and uses only built-in
expressions, so it serves batch tables and streaming DataFrames alike.
"""
