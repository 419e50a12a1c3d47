"""Input readers: transaction tables, raw feed lines and the category catalog."""
