"""DataFrame-to-DataFrame building blocks of the climate jobs."""
