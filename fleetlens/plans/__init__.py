"""End-to-end jobs and model builds composed from the operators."""
