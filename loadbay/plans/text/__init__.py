"""Word count jobs and metrics."""
