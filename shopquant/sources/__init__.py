"""Readers: stored tables, topic envelopes (batch or stream) and text file dialects."""
