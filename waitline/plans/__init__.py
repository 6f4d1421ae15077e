"""Runnable jobs over a tables folder: each takes a session and the folder
holding the raw tables (and ``parks``), and returns a DataFrame."""
