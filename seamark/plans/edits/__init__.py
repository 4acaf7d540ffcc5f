"""Jobs that apply edit form requests to the store."""
