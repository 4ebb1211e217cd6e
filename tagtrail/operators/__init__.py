"""Relational operators over parsed logs, dictionaries and event listings."""
