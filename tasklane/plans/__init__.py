"""Rerunnable jobs that run to completion, for use from a scheduler or the command line."""
