"""Column expressions (``Column -> Column``) used by the operators."""
