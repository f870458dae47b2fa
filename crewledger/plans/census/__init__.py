"""The employee census for the benefits provider and its underlying job terms."""
