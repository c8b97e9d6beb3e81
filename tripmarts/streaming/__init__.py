"""Structured Streaming jobs that keep warehouse tables current as trip files land."""
