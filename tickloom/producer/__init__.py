"""Jobs that publish messages to topics from the quote API, text files or the archive."""
