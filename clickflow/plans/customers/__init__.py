"""Customer profiles and behavioral analytics."""
