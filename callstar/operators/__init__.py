"""DataFrame operators (DataFrame -> DataFrame) for call record work."""
