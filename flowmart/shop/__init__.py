"""Schemas, constraints, reports and bulk writes for the five shop tables."""
