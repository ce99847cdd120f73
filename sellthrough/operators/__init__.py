"""Relational operators of the load: standardise, roll up, allocate, enrich, reconcile."""
