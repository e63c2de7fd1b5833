"""Structured Streaming jobs: landing, enrichment and maintained reports.

Each job reads files as they land (a file stream source with a declared
schema), transforms them with the same functions as the batch jobs, and writes
with a checkpoint so a stopped job resumes from its saved progress without
losing or repeating rows.
"""
