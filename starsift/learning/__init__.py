"""Models trained on the reviews: classifiers, word valences, clusters and topics."""
