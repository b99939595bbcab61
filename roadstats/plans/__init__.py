"""Runnable jobs: each takes a session and the folder of input tables.

These are the entry points a scheduler calls. They read the input tables with
declared schemas, run the operators, write whatever the job publishes under
the session's shared checkpoint folder, and return the job's result as a
DataFrame (lazily, except where a write must happen first).
"""
