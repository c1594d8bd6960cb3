"""Customer and product change history, and point-in-time views of sales."""
