"""Structured Streaming jobs that incrementally update stored tables.

Each job object manages one output location: ``start`` launches the streaming query and ``read`` returns the current
table. The checkpoint is stored at the same location, so a restarted job resumes from it. Results do not depend on
batch order or size. Late rows are never dropped, so no watermarks are used.
"""
