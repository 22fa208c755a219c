"""End-to-end plans: the silver build, replication, request-log loads and reports."""
