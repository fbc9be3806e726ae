"""Text corpus preprocessing for language-model training: scoring, cleaning and tokenization.

Nothing else in the library imports this package.
"""
