"""Marketplace jobs: silver cleaning, the calendar, the star, reports, measures, checks."""
