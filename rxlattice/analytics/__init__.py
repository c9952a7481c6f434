"""Reports on publications, drug mentions and sales."""
