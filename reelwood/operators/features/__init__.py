"""Build user features, profiles, training examples and their dictionaries from ratings and viewers."""
