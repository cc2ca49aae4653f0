"""Runnable jobs: each function takes a session and the folder holding the
input tables and returns the job's result as a DataFrame."""
