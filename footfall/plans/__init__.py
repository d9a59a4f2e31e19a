"""Jobs that chain several operators and publish their results."""
