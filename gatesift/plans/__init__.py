"""Scheduled jobs that curate the raw logs, write the curated tables and publish the reports."""
