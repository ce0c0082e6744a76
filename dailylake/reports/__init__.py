"""Read-only reports on the records a lake leaves: listings, job attempts and event logs."""
