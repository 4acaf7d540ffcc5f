"""Load deliveries into a star schema: 17 label dimensions, a time dimension and four fact tables."""
