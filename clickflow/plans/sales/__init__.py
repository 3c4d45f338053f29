"""Sales transactions and their restatements."""
