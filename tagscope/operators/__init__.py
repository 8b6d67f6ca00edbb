"""DataFrame-to-DataFrame operators over typed questions, title words and tags."""
