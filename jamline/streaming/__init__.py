"""Structured Streaming jobs over the live feed and the upload directory.

Each job is a small class that manages one output directory. ``writer(stream, ...)`` returns a ``DataStreamWriter``
to start with any trigger, and ``read()`` returns the stored output. The checkpoint is kept in the same directory,
so a restarted job resumes without losing or duplicating rows.

Records may arrive months late and must all be processed, so no job sets a watermark. State that would otherwise
grow unbounded is kept in tables: a micro-batch either only appends, or reads and rewrites only the affected days.
"""
