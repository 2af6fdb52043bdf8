"""DataFrame-to-DataFrame steps of the ticket jobs."""
