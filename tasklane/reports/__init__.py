"""Read-only reports on topics, consumers and the keyed table.

Redelivered messages and requests are deduplicated unless a report states otherwise.
"""
