"""Integrity constraints for the credit schema, and table operations that enforce them."""
