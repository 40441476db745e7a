"""Readers for the invoice stores and the landing folder, and the XML shredder."""
