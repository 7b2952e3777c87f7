"""The analyses, one module per workload.

``weather`` (fixed-width observations), ``climate`` (area means and filled gaps
of the same observations), ``fire`` (fire-department dispatches),
``flights`` (departure delays), ``iot`` (device telemetry), ``candy`` (candy
tallies), ``trips`` (bike-share trips), ``events`` (user events) and ``orders`` (revenue and
parts that sell together).  Each ``*_sql`` module beside them
states the exact answers of its queries in DuckDB SQL.
"""
