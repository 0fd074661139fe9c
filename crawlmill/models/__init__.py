"""Machine learning models trained on the crawl or the key/item log."""
