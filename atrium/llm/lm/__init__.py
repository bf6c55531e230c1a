"""Document scoring with a language model trained on the corpus."""
