"""Main text extraction for web pages: strips markup and boilerplate repeated across a host's pages."""
