"""Jobs that turn a crawled document table into language-model training data."""
