"""Clean the archive of polled features and derive outage history from successive polls."""
