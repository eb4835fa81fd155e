"""Readers for input tables, landed responses, staged CSVs, JSON payloads and the forecast API."""
