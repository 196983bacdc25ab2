"""Payout reports for sellers, authors and instructors."""
