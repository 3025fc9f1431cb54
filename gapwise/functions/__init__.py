"""Small SQL expressions shared by the operators."""
