"""Jobs on image embeddings and their clusters."""
