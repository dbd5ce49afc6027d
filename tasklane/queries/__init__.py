"""Every job and report as a function of a session and a folder of exported tables.

A query that writes does so in a fresh workspace and returns what it reads back from there, so
it can be run at any time without touching the exports or a deployment.
"""
