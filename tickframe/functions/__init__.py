"""Null and division rules, text helpers and window primitives."""
