"""Tracking stores for runs, metrics, artifacts, models, features and registry events.

Everything is stored as plain tables and files under one directory, using the schemas that the
history operators expect.
"""
