"""Operators that prepare language-model training data: filtering, de-duplication, mixing and tokenising."""
