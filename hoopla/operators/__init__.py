"""DataFrame → DataFrame operators that make up the analytics jobs."""
