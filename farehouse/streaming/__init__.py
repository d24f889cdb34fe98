"""Structured Streaming jobs that update tables as trip files arrive.

Each job takes a stream from `watch` and a warehouse, and returns a writer: start it with your own trigger,
or pass it to `drain`. Checkpoints are stored in the warehouse, so a restarted job resumes. Corrections arrive
months late and meter clocks can be years off, so no job sets a watermark and late data is never dropped.
"""

from farehouse.streaming.files import drain, watch

__all__ = ["drain", "watch"]
