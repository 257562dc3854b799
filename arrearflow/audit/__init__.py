"""Audit table schema and audit logging for jobs and step reports."""
