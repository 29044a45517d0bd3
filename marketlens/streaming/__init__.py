"""Structured Streaming jobs over the hourly feed.

Every job reads a landing folder as a stream with a declared schema, keeps
its progress in a checkpoint folder (so a stopped job resumes without loss
or duplicates) and writes to a table folder.  ``start_*`` functions return
the running ``StreamingQuery``; pass ``available_now=True`` to process what
has landed and stop.
"""
