"""Relational operators over bookings, surveys and schedules; each is DataFrame -> DataFrame."""
