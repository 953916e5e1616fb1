"""Readers and writers: raw tables, stored payloads, file layers and databases."""
