"""Column-level building blocks: code books and scalar expressions."""
