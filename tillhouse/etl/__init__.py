"""Transformations that convert raw records into star schema rows."""
