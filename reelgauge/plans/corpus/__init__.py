"""Word counts over text files."""
