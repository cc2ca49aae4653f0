"""Structured Streaming versions of the jobs: watermarked windows, stateful
processors with keyed state and timers, and resumable runs."""
