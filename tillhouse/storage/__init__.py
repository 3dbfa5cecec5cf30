"""Table storage: the warehouse directory, catalog registration and shared scratch space."""
