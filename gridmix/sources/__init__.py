"""Readers for stored tables, landed report files and index pages."""
