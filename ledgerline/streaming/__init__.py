"""Structured Streaming sources, restartable stateful jobs and state readers."""
