"""Relational operators of the fleet reports, checks and analytics."""
