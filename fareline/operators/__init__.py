"""DataFrame -> DataFrame operators. They take column names and thresholds as arguments and never create sessions."""
