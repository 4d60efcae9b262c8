"""Structured Streaming jobs that incrementally update warehouse tables as new files arrive.

Each job takes an input stream and a warehouse, and returns a writer for `runner.run_available_now`
or `runner.start`. Late data is never dropped, so there are no watermarks. Results are independent
of row order, batch size and restarts.
"""
