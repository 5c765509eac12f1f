"""General DataFrame operators used by the hospital plans."""
