"""Readers and writers for declared tables, CSV, text, object storage and mergeable stores."""
