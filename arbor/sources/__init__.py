"""Readers: warehouse tables, JSON Lines, relational tables, message logs and generators."""
