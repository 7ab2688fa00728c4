"""DataFrame -> DataFrame steps of the analytics jobs."""
