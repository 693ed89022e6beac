"""Streaming jobs that incrementally update stored tables as new files arrive.

Each job replays an archived table through a consumer. It starts a new run, or resumes an existing one given its name.
"""
