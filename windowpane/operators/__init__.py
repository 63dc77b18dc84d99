"""DataFrame -> DataFrame steps of the review statistics jobs."""
