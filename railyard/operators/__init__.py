"""Reusable DataFrame operators over plans, stops and board polls."""
