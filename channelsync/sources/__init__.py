"""Readers: back-office tables, CSV message bodies and stored channel answers."""
