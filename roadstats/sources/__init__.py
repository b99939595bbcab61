"""Readers and writers of the project's tables, files, logs and stores."""
