"""Streaming jobs that update warehouse tables as new files and rows arrive."""
