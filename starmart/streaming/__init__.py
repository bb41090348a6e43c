"""Structured Streaming jobs that update a warehouse as files arrive in a landing zone."""
