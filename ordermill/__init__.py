"""A marketplace order warehouse on Spark: Bronze, Silver and Gold, with reports and models on top."""
