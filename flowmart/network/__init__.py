"""Cleaning, reports and detections over network flows, one row per connection."""
