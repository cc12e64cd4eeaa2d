"""Operators: DataFrame-to-DataFrame steps of the corpus build, plus their reference SQL."""
