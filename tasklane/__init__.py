"""Stream coding tasks from a dataset through a topic into a keyed table for model inference."""

__version__ = "0.1.0"
