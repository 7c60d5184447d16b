"""Main text extraction for web pages. ``extraction`` provides the operator; the other modules support it."""
