"""Structured Streaming jobs that update warehouse tables as files arrive.

No job uses a watermark: any applicant, course or preference can be corrected at any time, so state
must never expire. A warehouse folder supports one writer at a time, so give each job its own folder
or run the jobs sequentially with ``every=None``.
"""
