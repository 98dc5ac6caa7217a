"""DataFrame -> DataFrame operators, grouped by concern.

Operators never create a session, never print and never collect unbounded
data; each returns a lazy plan for Catalyst to optimise.
"""
