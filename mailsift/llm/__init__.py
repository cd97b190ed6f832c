"""Turn crawled pages and documents into training data for language models.

Nothing else in mailsift depends on this package.
"""
