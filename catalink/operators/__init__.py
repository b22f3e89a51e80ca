"""DataFrame operators: cleaning, validation, blocking, resolving, storage, reports."""
