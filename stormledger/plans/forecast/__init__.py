"""The 24-hour persistence forecast, its input series and its accuracy."""
