"""Models trained on sales data. Results are deterministic regardless of input partitioning."""
