"""Read-only reports for the fraud-screening team, built from the event store and the mart."""
