"""Idempotent multi-step jobs that load, maintain and publish the warehouse."""
