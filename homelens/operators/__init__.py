"""DataFrame-to-DataFrame operators; every one works on all homes at once."""
