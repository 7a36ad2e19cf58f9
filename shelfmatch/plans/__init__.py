"""Batch jobs: they read the shop's tables or files, apply operators and publish the results.

A job takes the session and the folder of input tables, and returns a DataFrame. Jobs that store
something take ``out_dir``; without it they use a new folder below the session's shared folder.
"""
