"""Spark jobs that validate, join, partition by hour and export amounts booked against a location hierarchy."""
