"""Extract the main text of web pages by diffing pages with similar URLs."""
