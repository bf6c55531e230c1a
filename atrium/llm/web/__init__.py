"""Web page archiving and text extraction."""
