"""Jobs that span both systems."""
