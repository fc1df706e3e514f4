"""Structured Streaming jobs that incrementally update output tables.

Each job has a class that can be started on any streaming DataFrame, and a ``stream_...`` function
that replays a stored table, or the files in ``feed_dir``, through it and returns the final result.
A job's checkpoint is stored in its output folder. Restarting with the same folder processes the
files that have arrived since the last run, without losing or duplicating rows.

No job uses a watermark: sales can be posted or corrected weeks late, and late data must be counted.
"""
