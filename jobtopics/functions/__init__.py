"""Column expressions shared by the operators (dates, replies, labels, keywords)."""
