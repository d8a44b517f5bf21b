"""Load the nested person table and validate its source feed."""
