"""DataFrame-to-DataFrame transformations. They perform no writes and work on any table."""
