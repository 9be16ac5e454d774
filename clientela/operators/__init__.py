"""DataFrame -> DataFrame operators of the customer-value engine."""
