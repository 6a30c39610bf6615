"""Training-data operations over document and embedding tables."""
