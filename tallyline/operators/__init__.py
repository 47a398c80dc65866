"""Reusable relational operators: snapshot state, time steps, joins and checks."""
