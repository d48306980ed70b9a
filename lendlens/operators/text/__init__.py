"""Text mining operators: vocabularies, classifiers, topic modelling and document similarity."""
