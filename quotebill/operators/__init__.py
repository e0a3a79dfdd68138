"""DataFrame -> DataFrame operators of the billing domain."""
