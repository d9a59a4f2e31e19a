"""Single-step DataFrame transformations."""
