"""Registry of queries by name, used by the CLI."""

from inspect import getmembers, isfunction

from tasklane.queries import completions, ingestion, publishing, streams, tables, topics

QUERIES = {
    name: function
    for module in (publishing, ingestion, streams, topics, tables, completions)
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
