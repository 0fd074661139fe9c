"""Graph algorithms over ``(src, dst)`` edge tables, written as joins and aggregations."""
