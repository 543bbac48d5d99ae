"""Find and mask personal data by weak supervision. All work on texts is done by built-in Spark functions.

``kinds`` says what to look for, ``labelers`` vote on each candidate, ``model`` learns from the votes, and
``detection`` runs these steps over a corpus.
"""
