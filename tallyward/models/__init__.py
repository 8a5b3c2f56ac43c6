"""The billing models, from the source tables up to the charge-and-receipt mart."""
