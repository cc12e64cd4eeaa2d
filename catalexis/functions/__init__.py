"""Column expressions shared by the operators: tokens, normal forms, morphology, phonetics, similarity, vectors."""
