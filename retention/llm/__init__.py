"""Training-data operators over text corpora: cleaning, de-duplication, filtering, mixing and encoding."""
