"""DataFrame-to-DataFrame steps of the load and of the fetch log."""
