"""Features and models built on the warehouse, with distributed training and scoring."""
