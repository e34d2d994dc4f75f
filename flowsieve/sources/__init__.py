"""Readers and writers for CSV exports, JSON Lines, stored layers, dated tables and scratch storage."""
