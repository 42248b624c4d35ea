"""Structured Streaming versions of the landing and refresh jobs."""
