"""Structured Streaming versions of the state, log and sign-in jobs."""
