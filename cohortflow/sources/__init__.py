"""Readers and writers. Schemas are explicit, ids remain strings, and existing data is never overwritten."""
