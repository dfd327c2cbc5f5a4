"""DataFrame -> DataFrame operators, from landed documents to gold analytics."""
