"""Feature extraction, validation and polling gap detection for raw feed responses."""
