"""Machine learning models that serve as alternatives or complements to the co-occurrence model."""
